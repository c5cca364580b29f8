-- Current questions and answers.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1)
SELECT _Id, _PostTypeId, _ParentId, _OwnerUserId, _Tags, _Body FROM cur WHERE _PostTypeId IN (1, 2)
