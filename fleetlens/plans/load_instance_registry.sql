-- The registry exactly as uploaded.
SELECT host, cluster FROM instances
