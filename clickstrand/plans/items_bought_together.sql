-- The three items with the most similar buyers, by shared buyers over buyers of either.
WITH lines AS (SELECT value, string_split(value, ',') AS f FROM behavior_log),
parsed AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS ms
    FROM lines
    WHERE value <> '' AND len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+')
      AND try_cast(f[5] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
),
bought AS (SELECT DISTINCT user_id, item_id FROM parsed WHERE behavior = 'buy'),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
common AS (
    SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
shares AS (SELECT a, b, c, c / (x.n + y.n - c) AS s FROM common JOIN buyers x ON x.item_id = a JOIN buyers y ON y.item_id = b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) - 1 AS r FROM shares)
SELECT a AS item_id, CAST(r AS INTEGER) AS rank_no, b AS other_item_id, c AS common_buyers, s AS similarity FROM ranked WHERE r < 3
