-- Distinct accepted ids, NULL counting as one.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1)
SELECT count(*) AS distinct_values FROM (SELECT DISTINCT _AcceptedAnswerId FROM cur)
