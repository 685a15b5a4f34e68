SELECT class, count(*) AS n FROM parcels GROUP BY class
