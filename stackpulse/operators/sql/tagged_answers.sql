-- Answers whose question has an allowed tag.
WITH allowed AS (SELECT id, tag FROM tags WHERE tag IN ('javascript', 'java', 'python', 'c#', 'php', 'c++', 'c', 'r', 'ruby', 'scala', 'go', 'matlab'))
SELECT * FROM answers WHERE parent_id IN (SELECT id FROM allowed)
