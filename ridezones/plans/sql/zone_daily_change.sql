-- Rides per zone and day with the zone's previous day with rides and the change.
WITH labelled AS (
  SELECT p.dt,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon) AND p.dt IS NOT NULL),
daily AS (SELECT cid, CAST(dt AS DATE) AS day, count(*) AS rides FROM labelled GROUP BY cid, CAST(dt AS DATE))
SELECT cid, day, rides,
       lag(day) OVER (PARTITION BY cid ORDER BY day) AS prev_day,
       lag(rides) OVER (PARTITION BY cid ORDER BY day) AS prev_rides,
       rides - lag(rides) OVER (PARTITION BY cid ORDER BY day) AS change
FROM daily
