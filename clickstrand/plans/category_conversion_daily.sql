-- Categories of each UTC day by the share of viewers who also bought.
WITH lines AS (SELECT value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
per_user AS (
    SELECT CAST(epoch_ms(ms) AS DATE) AS day, category_id, user_id, max(behavior = 'pv') AS viewed, max(behavior = 'buy') AS bought
    FROM parsed GROUP BY ALL
),
shares AS (
    SELECT day, category_id, count(*) AS viewers, count(*) FILTER (bought) AS buyers FROM per_user WHERE viewed GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY buyers / viewers DESC, category_id) - 1 AS INTEGER) AS rank_no,
       category_id, viewers, buyers, buyers / viewers AS conversion
FROM shares
