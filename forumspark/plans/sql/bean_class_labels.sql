-- Distinct bean classes.
SELECT DISTINCT Class FROM bean_samples
