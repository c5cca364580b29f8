-- Median hours to the accepted answer, per tag.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _Id ORDER BY _LastActivityDate DESC) AS rn FROM posts) WHERE rn = 1), acc AS (SELECT list_distinct(
  CASE WHEN q._Tags IS NULL OR q._Tags = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(q._Tags, '^<|>$', '', 'g'), '><') END) AS tags,
  (epoch_us(a._CreationDate) - epoch_us(q._CreationDate)) / 3600000000.0 AS hours
  FROM cur q JOIN cur a ON a._Id = q._AcceptedAnswerId AND a._ParentId = q._Id AND a._PostTypeId = 2 WHERE q._PostTypeId = 1)
SELECT _Tags, count(*) AS accepted, median(hours) AS median_hours FROM (SELECT unnest(tags) AS _Tags, hours FROM acc) GROUP BY _Tags
