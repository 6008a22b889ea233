-- Profile of every author of the scoped corpus.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
sa AS (SELECT * FROM answers WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND parent_id IN (SELECT id FROM allowed)),
posts AS (SELECT 'question' AS kind, id AS post_id, id AS question_id, owner_user_id, creation_date, score FROM sq UNION ALL SELECT 'answer', id, parent_id, owner_user_id, creation_date, score FROM sa),
totals AS (SELECT owner_user_id, CAST(sum(score) AS BIGINT) AS total_score FROM posts GROUP BY owner_user_id),
levels AS (SELECT owner_user_id, total_score, CASE WHEN total_score IS NULL THEN 'Expert' WHEN total_score < 50 THEN 'Novice' WHEN total_score < 200 THEN 'Beginner' WHEN total_score < 500 THEN 'Intermediate' WHEN total_score < 1000 THEN 'Advanced' ELSE 'Expert' END AS expertise_level FROM totals)
SELECT p.owner_user_id, count(*) FILTER (WHERE kind = 'question') AS questions, count(*) FILTER (WHERE kind = 'answer') AS answers, l.total_score, l.expertise_level, min(CAST(year(p.creation_date AT TIME ZONE 'UTC') AS INTEGER)) AS first_year, max(CAST(year(p.creation_date AT TIME ZONE 'UTC') AS INTEGER)) AS last_year FROM posts p JOIN levels l ON p.owner_user_id = l.owner_user_id WHERE p.owner_user_id IS NOT NULL GROUP BY p.owner_user_id, l.total_score, l.expertise_level
