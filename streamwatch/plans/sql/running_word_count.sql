WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line_text FROM documents)
SELECT word, count(*) AS cnt FROM (SELECT unnest({{line_words}}) AS word FROM lines) GROUP BY ALL
