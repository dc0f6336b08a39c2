-- Rides and distinct trip ids per zone and hour of day.
WITH labelled AS (
  SELECT p.trip_id, p.dt,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT cid, CAST(hour(dt) AS INTEGER) AS hr, count(*) AS rides, count(DISTINCT trip_id) AS trips
FROM labelled GROUP BY cid, hour(dt)
