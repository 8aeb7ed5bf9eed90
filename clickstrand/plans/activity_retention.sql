-- Newcomers of each activity and day, and how many of them came on each day since.
WITH lines AS (SELECT value, string_split(value, ',') AS f FROM activity_log),
seen AS (SELECT DISTINCT f[2] AS activity_id, f[1] AS user_id, substr(f[3], 1, 10) AS day FROM lines WHERE value <> '' AND len(f) >= 5),
firsts AS (SELECT activity_id, user_id, min(day) AS first_day FROM seen GROUP BY ALL),
sizes AS (SELECT activity_id, first_day, count(*) AS newcomers FROM firsts GROUP BY ALL)
SELECT activity_id, first_day, day, count(*) AS users, newcomers, count(*) / newcomers AS retention
FROM seen JOIN firsts USING (activity_id, user_id) JOIN sizes USING (activity_id, first_day)
GROUP BY activity_id, first_day, day, newcomers
