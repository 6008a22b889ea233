-- Posts created in UTC years 2000 to 2015.
SELECT 'question' AS kind, id, creation_date FROM questions WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00'
UNION ALL
SELECT 'answer', id, creation_date FROM answers WHERE creation_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND creation_date < TIMESTAMPTZ '2016-01-01 00:00:00+00'
