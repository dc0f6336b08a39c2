-- Pickups after a trip through messages (null coordinates sent as 0.0, empty text read as null),
-- scored against zones-2024-06; rides without a zone are dropped.
WITH sent AS (
  SELECT p.dt, coalesce(p.lat, 0.0) AS lat, coalesce(p.lon, 0.0) AS lon, nullif(p.base, '') AS base
  FROM pickups p),
labelled AS (
  SELECT s.*, CASE WHEN isnan(s.lat) OR isnan(s.lon) THEN NULL ELSE
           (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
            ORDER BY (s.lat - c.clat) * (s.lat - c.clat) + (s.lon - c.clon) * (s.lon - c.clon), c.cid LIMIT 1) END AS cid
  FROM sent s)
SELECT l.cid, l.dt, l.lat, l.lon, l.base, c.clat, c.clon
FROM labelled l JOIN zone_centres c ON c.model_id = 'zones-2024-06' AND c.cid = l.cid
