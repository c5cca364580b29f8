-- New questions per tag and month.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), dq AS (SELECT _Id, _CreationDate, unnest(list_distinct(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END)) AS _Tags FROM cur WHERE _PostTypeId = 1)
SELECT _Tags, CAST(date_trunc('month', _CreationDate) AS DATE) AS month, count(*) AS questions FROM dq GROUP BY 1, 2
