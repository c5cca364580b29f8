-- Samples per bean class with rank.
SELECT Class, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, Class) AS INTEGER) AS rank FROM bean_samples GROUP BY Class
