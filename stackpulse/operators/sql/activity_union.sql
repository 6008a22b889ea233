-- Author and score of every scoped post.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab')),
sq AS (SELECT * FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND id IN (SELECT id FROM allowed)),
sa AS (SELECT * FROM answers WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00' AND parent_id IN (SELECT id FROM allowed)),
posts AS (SELECT 'question' AS kind, id AS post_id, id AS question_id, owner_user_id, creation_date, score FROM sq UNION ALL SELECT 'answer', id, parent_id, owner_user_id, creation_date, score FROM sa)
SELECT owner_user_id, score FROM posts
