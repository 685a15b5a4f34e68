SELECT province, year, production_tonnes, source FROM production
WHERE province IN (SELECT name FROM zone_registry WHERE name IS NOT NULL)
