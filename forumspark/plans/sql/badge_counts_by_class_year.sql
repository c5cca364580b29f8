-- Badge awards and holders per class and year.
SELECT _Class, CAST(year(_Date) AS INTEGER) AS year, count(*) AS awards, count(DISTINCT _UserId) AS holders FROM badges GROUP BY 1, 2
