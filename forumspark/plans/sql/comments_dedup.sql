-- One row per comment id.
WITH com AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id) AS rn FROM post_comments) WHERE rn = 1)
SELECT _Id, _PostId, _Score, _Text, _CreationDate, _UserDisplayName, _UserId, _ContentLicense FROM com
