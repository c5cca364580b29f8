-- Up votes over down votes.
SELECT _Id, CASE WHEN _DownVotes = 0 THEN NULL ELSE CAST(_UpVotes AS DOUBLE) / _DownVotes END AS UpVotesToDownVotes FROM forum_users
