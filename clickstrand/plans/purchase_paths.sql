-- Every purchase with the buyer's views of the item since the purchase before it.
WITH lines AS (SELECT value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
bought AS (
    SELECT user_id, item_id, ms, lag(ms) OVER (PARTITION BY user_id, item_id ORDER BY ms) AS before
    FROM (SELECT DISTINCT user_id, item_id, ms FROM parsed WHERE behavior = 'buy')
),
viewed AS (SELECT DISTINCT user_id, item_id, ms FROM parsed WHERE behavior = 'pv')
SELECT b.user_id, b.item_id, epoch_ms(b.ms) AS bought_at, count(v.ms) AS views,
       epoch_ms(min(v.ms)) AS first_view_at, epoch_ms(max(v.ms)) AS last_view_at
FROM bought b LEFT JOIN viewed v
  ON v.user_id = b.user_id AND v.item_id = b.item_id AND v.ms <= b.ms AND (b.before IS NULL OR v.ms > b.before)
GROUP BY b.user_id, b.item_id, b.ms
