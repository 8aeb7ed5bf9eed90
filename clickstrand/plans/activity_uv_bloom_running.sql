-- Running Bloom-counted unique visitors and clicks per key after every activity row.
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM activity_log),
parsed AS (
    SELECT seq, f[1] AS user_id, f[2] AS activity_id, f[3] AS dt, f[4] AS event_type, f[5] AS province
    FROM lines WHERE value <> '' AND len(f) >= 5
),
bits AS (
    SELECT seq, activity_id, event_type,
           CAST(('0x' || substr(md5(CAST(i AS VARCHAR) || ':' || user_id), 1, 15)) AS BIGINT) % 72984448 AS bit
    FROM (SELECT *, unnest(range(5)) AS i FROM parsed)
),
setters AS (SELECT DISTINCT min(seq) AS seq FROM bits GROUP BY activity_id, event_type, bit)
SELECT p.seq, p.activity_id, p.event_type,
       CAST(sum(CASE WHEN s.seq IS NULL THEN 0 ELSE 1 END) OVER w AS BIGINT) AS uv_bloom,
       CAST(count(*) OVER w AS BIGINT) AS pv
FROM parsed p LEFT JOIN setters s ON p.seq = s.seq
WINDOW w AS (PARTITION BY p.activity_id, p.event_type ORDER BY p.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
