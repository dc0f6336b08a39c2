-- Positioned pickups with their [lat, lon] feature list.
SELECT trip_id, [lat, lon] AS features
FROM pickups
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
