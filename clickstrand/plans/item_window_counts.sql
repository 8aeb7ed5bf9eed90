-- Page views per item in every 60 s window sliding by 5 s (12 windows per row).
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT seq, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
           try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
pv AS (SELECT * FROM parsed WHERE behavior = 'pv'),
win AS (SELECT item_id, (CAST(floor(ms / 5000.0) AS BIGINT) - unnest(range(12))) * 5000 AS s FROM pv)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end, item_id, count(*) AS view_count
FROM win GROUP BY s, item_id
