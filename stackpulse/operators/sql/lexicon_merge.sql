-- Base lexicon with the domain overrides upserted.
WITH overrides(term, valence) AS (VALUES ('bug', -2.0), ('error', -1.5), ('crash', -2.5), ('feature', 1.5), ('efficient', 2.0), ('slow', -1.5), ('fast', 1.5), ('optimized', 2.0), ('clean', 1.5), ('messy', -1.5), ('intuitive', 2.0), ('confusing', -2.0), ('powerful', 2.5), ('limited', -1.5))
SELECT term, valence FROM lexicon WHERE term NOT IN (SELECT term FROM overrides) UNION ALL SELECT term, CAST(valence AS DOUBLE) FROM overrides
