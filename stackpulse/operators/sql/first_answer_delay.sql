-- Hours to the first answer per year and tag.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
fa AS (SELECT q.id, q.creation_date AS asked, min(a.creation_date) AS first FROM sq q JOIN answers a ON a.parent_id = q.id AND a.creation_date >= q.creation_date GROUP BY q.id, q.creation_date),
d AS (SELECT DISTINCT fa.id, CAST(year(fa.asked AT TIME ZONE 'UTC') AS INTEGER) AS year, t.tag, (epoch_us(fa.first) - epoch_us(fa.asked)) / 3600000000.0 AS hours FROM fa JOIN allowed t ON t.id = fa.id)
SELECT year, tag, count(*) AS answered, avg(hours) AS mean_hours, median(hours) AS median_hours FROM d GROUP BY 1, 2
