-- UTC year of every post.
SELECT 'question' AS kind, id, CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year FROM questions UNION ALL SELECT 'answer', id, CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) FROM answers
