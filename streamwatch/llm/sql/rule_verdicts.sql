WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, list(word) OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place
    FROM windows
    WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
),
stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:], upper(word)]) AS word
    FROM (
        SELECT unnest(regexp_extract_all('
            the of and to a in is that it for was on with as be by at this are from
            der die das und zu den von mit ist des sich auf für nicht dem ein eine als im
            le la les de du et un une est en que qui dans pour pas au sur par avec
            el los las y del se por con no una su para es al lo', '\S+')) AS word
    )
),
stops AS (
    SELECT doc_id, count(*) AS n FROM placed SEMI JOIN stop_words USING (word) GROUP BY doc_id
),
counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           coalesce(stops.n, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦▪]\s'))) AS n_bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               AS n_ellipses
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
),
judged AS (
    SELECT *,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           concat_ws(',',
               if(n_words > 100000, 'too_long', NULL),
               if(word_chars NOT BETWEEN 2 * n_words AND 14 * n_words, 'odd_word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(2 * n_letters < word_chars, 'few_letters', NULL),
               if(2 * n_capitals > n_letters, 'shouting', NULL),
               if(n_words >= 50 AND 25 * n_stop_words < n_words, 'few_stop_words', NULL),
               if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
               if(n_words >= 50 AND 10 * n_bullets > 9 * n_lines, 'bullet_list', NULL),
               if(n_words >= 50 AND 10 * n_ellipses > 3 * n_lines, 'teasers', NULL)
           ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
