-- The pieces of line_text between blanks, without trailing empty ones.
CASE
    WHEN line_text = '' THEN ['']
    WHEN rtrim(line_text, ' ') <> '' THEN string_split(rtrim(line_text, ' '), ' ')
END
