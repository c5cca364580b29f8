-- Posts accepted as some post's answer.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1)
SELECT _Id, _PostTypeId, _ParentId, _AcceptedAnswerId, _OwnerUserId, _OwnerDisplayName, _CreationDate, _Title, _Tags, _Body, _Score, _ViewCount, _AnswerCount, _CommentCount, _FavoriteCount, _LastEditorUserId, _LastEditorDisplayName, _LastEditDate, _LastActivityDate, _ClosedDate, _CommunityOwnedDate, _ContentLicense FROM cur WHERE _Id IN (SELECT _AcceptedAnswerId FROM cur WHERE _AcceptedAnswerId IS NOT NULL)
