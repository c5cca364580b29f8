-- The 100 highest-reputation users.
SELECT _Id AS UserId, _DisplayName, _Reputation, _UpVotes, _DownVotes FROM forum_users ORDER BY _Reputation DESC, _Id LIMIT 100
