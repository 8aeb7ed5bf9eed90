-- Parsed behavior rows whose behavior is exactly 'pv'.
WITH lines AS (SELECT seq, file, value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT seq, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
           try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
pv AS (SELECT * FROM parsed WHERE behavior = 'pv')
SELECT seq, user_id, item_id, category_id, behavior, epoch_ms(ms) AS ts FROM pv
