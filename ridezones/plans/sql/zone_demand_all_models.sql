-- Rides per zone under every stored model.
WITH near AS (
  SELECT m.model_id,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = m.model_id
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p CROSS JOIN (SELECT DISTINCT model_id FROM zone_centres) m
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT model_id, cid, count(*) AS rides FROM near GROUP BY model_id, cid
