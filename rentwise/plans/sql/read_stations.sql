SELECT * FROM metro_stations WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat <> 0 AND lng <> 0
