-- First tokens of topic 'lines' in 5 s windows taken every 10 s.
WITH lines AS (
    SELECT "offset", partition, "timestamp", TRY(decode(value)) AS value FROM topic_records WHERE topic = 'lines'
),
firsts AS (
    SELECT epoch_ms("timestamp") AS ms,
           CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END AS token
    FROM lines WHERE value IS NOT NULL
)
SELECT epoch_ms(ms - (ms % 10000)) AS window_start, epoch_ms(ms - (ms % 10000) + 5000) AS window_end, token,
       count(*) AS n
FROM firsts WHERE ms % 10000 < 5000 GROUP BY ALL
