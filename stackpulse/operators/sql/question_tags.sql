-- Scoped questions paired with each allowed tag row.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab'))
SELECT q.id, q.owner_user_id, q.creation_date, q.score, a.tag FROM questions q JOIN allowed a ON q.id = a.id WHERE q.creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND q.creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00'
