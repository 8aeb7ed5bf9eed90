-- Per item and UTC hour: distinct viewers, buyers, viewers who bought, and their share.
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
per_user AS (
    SELECT item_id, CAST(floor(ms / 3600000.0) AS BIGINT) * 3600000 AS h, user_id,
           max(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS b
    FROM parsed WHERE behavior IN ('pv', 'buy') GROUP BY ALL
),
conv AS (
    SELECT item_id, h, CAST(sum(v) AS BIGINT) AS viewers, CAST(sum(b) AS BIGINT) AS buyers,
           CAST(sum(v * b) AS BIGINT) AS viewers_who_bought
    FROM per_user GROUP BY ALL
)
SELECT item_id, epoch_ms(h) AS hour_start, viewers, buyers, viewers_who_bought,
       CASE WHEN viewers > 0 THEN viewers_who_bought / viewers END AS conversion
FROM conv
