-- Popularity cells numbered by year, count descending, tag.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
pop AS (SELECT CAST(year(q.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year, a.tag, CAST(count(*) AS BIGINT) AS question_count FROM sq q JOIN allowed a ON q.id = a.id GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY year, question_count DESC, tag) AS INTEGER) AS position FROM pop
