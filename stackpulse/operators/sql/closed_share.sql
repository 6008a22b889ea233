-- Share of closed questions per year and tag.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
qt AS (SELECT DISTINCT q.id, CAST(year(q.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year, a.tag, q.closed_date FROM sq q JOIN allowed a ON q.id = a.id)
SELECT year, tag, count(*) AS questions, count(closed_date) AS closed, count(closed_date) / count(*) AS closed_share FROM qt GROUP BY 1, 2
