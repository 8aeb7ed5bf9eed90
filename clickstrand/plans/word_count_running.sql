-- Every token with its word's running count in (seq, pos) order.
WITH tokens AS (
    SELECT seq, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
    FROM (SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END AS t
          FROM text_lines)
)
SELECT seq, pos, token AS word,
       CAST(count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
FROM tokens
