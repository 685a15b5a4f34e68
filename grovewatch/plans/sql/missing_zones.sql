SELECT DISTINCT province FROM production
WHERE province NOT IN (SELECT name FROM zones WHERE name IS NOT NULL)
