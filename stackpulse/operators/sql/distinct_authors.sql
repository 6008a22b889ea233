-- Distinct authors and post rows per year and tag.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
da AS (SELECT DISTINCT id, tag FROM allowed),
p AS (SELECT id AS question_id, owner_user_id, creation_date FROM questions UNION ALL SELECT parent_id, owner_user_id, creation_date FROM answers)
SELECT CAST(year(p.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year, da.tag, count(DISTINCT p.owner_user_id) AS authors, count(*) AS posts FROM p JOIN da ON p.question_id = da.id WHERE p.creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND p.creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' GROUP BY 1, 2
