-- Every pickup with the nearest centre of model zones-2024-06 (lowest cid on a tie).
SELECT p.trip_id, p.dt, p.lat, p.lon, p.base,
       CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS prediction
FROM pickups p
