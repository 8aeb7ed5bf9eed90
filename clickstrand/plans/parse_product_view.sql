-- Typed product views: blank lines skipped, fields trimmed, numeric operation and time.
WITH lines AS (SELECT seq, file, value, list_transform(string_split(value, ','), lambda x: trim(x, ' ')) AS f
               FROM product_view_log WHERE trim(value, ' ') <> ''),
parsed AS (
    SELECT seq, f[1] AS product_id, f[2] AS user_id, CAST(f[3] AS BIGINT) AS operation, CAST(f[4] AS BIGINT) AS ms
    FROM lines
    WHERE len(f) >= 4 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
      AND try_cast(f[3] AS BIGINT) IS NOT NULL AND try_cast(f[4] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
)
SELECT seq, product_id, user_id, operation, epoch_ms(ms) AS ts FROM parsed
