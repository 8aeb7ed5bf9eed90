-- Every line with the running count of its first token in seq order.
WITH firsts AS (
    SELECT seq, CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END AS token
    FROM text_lines
)
SELECT seq, token, CAST(count(*) OVER (PARTITION BY token ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
FROM firsts
