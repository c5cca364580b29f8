-- Tags with at least 1% of all occurrences.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), c AS (SELECT t AS _Tags, count(*) AS counts FROM (SELECT unnest(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END) AS t FROM cur) GROUP BY t)
SELECT _Tags, counts FROM c WHERE counts >= 0.01 * (SELECT sum(counts) FROM c)
