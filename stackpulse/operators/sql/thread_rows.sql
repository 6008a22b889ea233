-- Answers joined to their question and each of its tag rows.
SELECT a.id, a.owner_user_id, a.creation_date, a.parent_id, a.score, a.body, q.owner_user_id AS owner_user_id_question, q.creation_date AS creation_date_question, q.closed_date AS closed_date_question, q.score AS score_question, q.title AS title_question, q.body AS body_question, t.tag FROM answers a JOIN questions q ON a.parent_id = q.id JOIN tags t ON t.id = a.parent_id
