-- Per UTC day and category: distinct viewers, carters, buyers, and buyers who also viewed.
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[3] AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
per_user AS (
    SELECT CAST(epoch_ms(ms) AS DATE) AS day, category_id, user_id,
           max(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS b
    FROM parsed WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY ALL
)
SELECT day, category_id, CAST(sum(v) AS BIGINT) AS viewers, CAST(sum(c) AS BIGINT) AS carters,
       CAST(sum(b) AS BIGINT) AS buyers, CAST(sum(b * v) AS BIGINT) AS buyers_who_viewed
FROM per_user GROUP BY ALL
