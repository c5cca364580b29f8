-- Current posts of the 100 highest-reputation users.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), top AS (SELECT _Id FROM forum_users ORDER BY _Reputation DESC, _Id LIMIT 100)
SELECT p._Id, p._OwnerUserId AS UserId, p._PostTypeId, p._Body FROM cur p JOIN top ON p._OwnerUserId = top._Id
