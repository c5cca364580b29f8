-- Tag-based badge holders and awards by class.
SELECT _Name, count(DISTINCT _UserId) AS holders, sum(CASE WHEN _Class = 1 THEN 1 ELSE 0 END) AS gold,
  sum(CASE WHEN _Class = 2 THEN 1 ELSE 0 END) AS silver, sum(CASE WHEN _Class = 3 THEN 1 ELSE 0 END) AS bronze
FROM badges WHERE _TagBased GROUP BY _Name
