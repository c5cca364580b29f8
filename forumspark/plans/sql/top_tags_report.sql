-- The 20 most used tags with counts, millions and rank.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), top AS (SELECT t AS _Tags, count(*) AS counts FROM (SELECT unnest(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END) AS t FROM cur) GROUP BY t ORDER BY counts DESC, t LIMIT 20)
SELECT _Tags, counts, counts / 1000000.0 AS posts_millions, CAST(row_number() OVER (ORDER BY counts DESC, _Tags) AS INTEGER) AS rank FROM top
