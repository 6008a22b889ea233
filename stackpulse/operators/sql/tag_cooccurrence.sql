-- Questions carrying both tags of a pair.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
qt AS (SELECT DISTINCT a.id, a.tag FROM allowed a JOIN sq ON sq.id = a.id)
SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS questions FROM qt x JOIN qt y ON x.id = y.id AND x.tag < y.tag GROUP BY 1, 2
