-- Scoped posts paired with each allowed tag row of their thread.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab'))
SELECT p.kind, p.post_id, p.question_id, p.creation_date, a.tag FROM (SELECT 'question' AS kind, id AS post_id, id AS question_id, creation_date FROM questions UNION ALL SELECT 'answer', id, parent_id, creation_date FROM answers) p JOIN allowed a ON p.question_id = a.id WHERE p.creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND p.creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00'
