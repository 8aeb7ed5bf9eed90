-- Running exact unique visitors and clicks per key after every activity row.
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM activity_log),
parsed AS (
    SELECT seq, f[1] AS user_id, f[2] AS activity_id, f[3] AS dt, f[4] AS event_type, f[5] AS province
    FROM lines WHERE value <> '' AND len(f) >= 5
),
flagged AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY activity_id, event_type, user_id ORDER BY seq) = 1
                   THEN 1 ELSE 0 END AS first_seen
    FROM parsed
)
SELECT seq, activity_id, event_type,
       CAST(sum(first_seen) OVER w AS BIGINT) AS uv, CAST(count(*) OVER w AS BIGINT) AS pv
FROM flagged
WINDOW w AS (PARTITION BY activity_id, event_type ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
