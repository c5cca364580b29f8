-- Comments on answers under their question's top tags.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), top AS (SELECT t AS _Tags, count(*) AS counts FROM (SELECT unnest(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END) AS t FROM cur) GROUP BY t ORDER BY counts DESC, t LIMIT 20), qwt AS (SELECT q._Id, q._Body, q.t AS _Tags FROM (SELECT _Id, _Body, unnest(CASE WHEN _Tags IS NULL OR _Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(_Tags, '^<|>$', '', 'g'), '><') END) AS t FROM cur WHERE _PostTypeId = 1) q WHERE q.t IN (SELECT _Tags FROM top)), aft AS (SELECT a._Id, a._Body, qwt._Tags, a._OwnerUserId FROM cur a JOIN qwt ON a._ParentId = qwt._Id WHERE a._PostTypeId = 2), com AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id) AS rn FROM post_comments) WHERE rn = 1)
SELECT c._Id, c._PostId, c._Text, aft._Tags FROM com c JOIN aft ON c._PostId = aft._Id
