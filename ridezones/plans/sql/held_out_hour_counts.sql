-- Held-out pickups (hash split) with a zone per hour of day.
WITH labelled AS (
  SELECT p.dt, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS prediction FROM pickups p
  WHERE substr(md5('5043:' || CAST(p.trip_id AS VARCHAR)), 1, 8) >= 'b3333333')
SELECT CAST(hour(dt) AS INTEGER) AS hr, count(prediction) AS ct FROM labelled GROUP BY hour(dt)
