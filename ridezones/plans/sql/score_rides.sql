-- Positioned pickups with the nearest centre of zones-2024-06 (lowest cid on a tie) and that centre.
WITH labelled AS (
  SELECT p.trip_id, p.dt, p.lat, p.lon, p.base,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT l.trip_id, l.dt, l.lat, l.lon, l.base, l.cid, c.clat, c.clon
FROM labelled l JOIN zone_centres c ON c.model_id = 'zones-2024-06' AND c.cid = l.cid
