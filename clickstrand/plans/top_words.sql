-- The three most frequent words, ties to the smaller word.
WITH tokens AS (
    SELECT seq, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
    FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END AS t
          FROM text_lines)
),
counts AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS rank_no, word, n
FROM counts ORDER BY n DESC, word LIMIT 3
