-- Activity counts per user.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), com AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id) AS rn FROM post_comments) WHERE rn = 1)
SELECT u._Id,
  coalesce((SELECT sum(CASE WHEN _PostTypeId = 1 THEN 1 ELSE 0 END) FROM cur WHERE _OwnerUserId = u._Id), 0) AS questions,
  coalesce((SELECT sum(CASE WHEN _PostTypeId = 2 THEN 1 ELSE 0 END) FROM cur WHERE _OwnerUserId = u._Id), 0) AS answers,
  (SELECT count(*) FROM com WHERE _UserId = u._Id) AS comments,
  (SELECT count(*) FROM badges WHERE _UserId = u._Id) AS badges,
  (SELECT max(_CreationDate) FROM cur WHERE _OwnerUserId = u._Id) AS last_post
FROM forum_users u
