-- Rides per zone of model zones-2024-06 with the zone's centre.
WITH labelled AS (SELECT CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p)
SELECT l.cid, c.clat, c.clon, count(*) AS rides
FROM labelled l JOIN zone_centres c ON c.model_id = 'zones-2024-06' AND c.cid = l.cid
GROUP BY l.cid, c.clat, c.clon
