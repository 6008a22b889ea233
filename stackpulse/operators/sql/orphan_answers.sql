-- Answers whose question is missing.
SELECT DISTINCT id, parent_id, creation_date FROM answers WHERE parent_id NOT IN (SELECT id FROM questions)
