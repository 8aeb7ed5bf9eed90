-- After every trade with a category: running sum of its category, the map of
-- latest running sums of all categories seen so far, and their total.
WITH rows AS (
    SELECT trade_id, category, coalesce(qty, 0) AS q,
           row_number() OVER (ORDER BY trade_id, category) AS pos
    FROM trade_feed WHERE category IS NOT NULL
),
cats AS (SELECT DISTINCT category AS c FROM rows),
per_cat AS (
    SELECT r.pos, cats.c,
           sum(CASE WHEN r.category = cats.c THEN r.q ELSE 0 END)
               OVER (PARTITION BY cats.c ORDER BY r.pos ROWS UNBOUNDED PRECEDING) AS s,
           sum(CASE WHEN r.category = cats.c THEN 1 ELSE 0 END)
               OVER (PARTITION BY cats.c ORDER BY r.pos ROWS UNBOUNDED PRECEDING) AS n
    FROM rows r, cats
),
maps AS (
    SELECT pos, map_from_entries(list({'key': c, 'value': CAST(s AS BIGINT)} ORDER BY c) FILTER (WHERE n > 0)) AS totals,
           CAST(sum(CASE WHEN n > 0 THEN s ELSE 0 END) AS BIGINT) AS grand_total
    FROM per_cat GROUP BY pos
)
SELECT r.trade_id, r.category, CAST(m.totals[r.category] AS BIGINT) AS running_sum, m.totals, m.grand_total
FROM rows r JOIN maps m USING (pos)
