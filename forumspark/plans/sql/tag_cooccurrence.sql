-- Questions per pair of distinct tags.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), dqt AS (SELECT _Id, unnest(list_distinct(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END)) AS _Tags FROM cur WHERE _PostTypeId = 1)
SELECT a._Tags AS tag_a, b._Tags AS tag_b, count(*) AS questions FROM dqt a JOIN dqt b ON a._Id = b._Id AND a._Tags < b._Tags GROUP BY 1, 2
