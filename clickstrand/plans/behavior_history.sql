-- Events of both behavior logs, each once, with the number of rows that state it.
WITH lines AS (SELECT value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
docs AS (
    SELECT seq, file, value, CASE WHEN json_valid(value) THEN value END AS doc FROM behavior_feed
),
objects AS (
    SELECT seq, file, value, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object
    FROM docs
),
fields AS (
    SELECT *,
           doc ->> '$.itemId' AS item_id,
           doc ->> '$.type' AS behavior,
           json_type(doc, '$.timestamp') AS ts_type,
           doc ->> '$.timestamp' AS ts_text
    FROM objects
),
typed AS (
    SELECT *,
           CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN try_cast(ts_text AS BIGINT)
                WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN try_cast(ts_text AS BIGINT)
           END AS ms
    FROM fields
),
fed AS (
    SELECT seq, doc ->> '$.userId' AS user_id, item_id, doc ->> '$.categoryId' AS category_id, behavior,
           ms,
           coalesce(CASE WHEN json_type(doc, '$.counts') IN ('BIGINT', 'UBIGINT')
                         THEN try_cast(doc ->> '$.counts' AS BIGINT) END, 1) AS counts
    FROM typed WHERE is_object AND item_id IS NOT NULL AND behavior IS NOT NULL AND ms BETWEEN -9223372036854775 AND 9223372036854775
),
events AS (
    SELECT user_id, item_id, category_id, behavior, ms, 1 AS l, 0 AS f FROM parsed
    UNION ALL SELECT user_id, item_id, category_id, behavior, ms, 0, 1 FROM fed
)
SELECT CAST(epoch_ms(ms) AS DATE) AS day, user_id, item_id, category_id, behavior, epoch_ms(ms) AS ts,
       CAST(sum(l) AS BIGINT) AS log_rows, CAST(sum(f) AS BIGINT) AS feed_rows
FROM events GROUP BY user_id, item_id, category_id, behavior, ms
