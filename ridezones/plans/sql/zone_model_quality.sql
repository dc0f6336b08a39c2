-- Per stored model: positioned rides, cost, mean distance and share farther than 0.05 degrees from the centre.
WITH p AS (SELECT lat, lon FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
near AS (
  SELECT m.model_id,
         (SELECT min((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon))
          FROM zone_centres c WHERE c.model_id = m.model_id) AS d2
  FROM p CROSS JOIN (SELECT DISTINCT model_id FROM zone_centres) m)
SELECT model_id, count(*) AS rides, sum(d2) AS cost, avg(sqrt(d2)) AS mean_dist,
       avg(CASE WHEN sqrt(d2) > 0.05 THEN 1.0 ELSE 0.0 END)::DOUBLE AS far_share
FROM near GROUP BY model_id
