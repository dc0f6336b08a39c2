-- Rides per zone and calendar day.
WITH labelled AS (SELECT p.dt, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p)
SELECT cid, CAST(dt AS DATE) AS day, count(*) AS rides FROM labelled
WHERE cid IS NOT NULL AND dt IS NOT NULL GROUP BY cid, CAST(dt AS DATE)
