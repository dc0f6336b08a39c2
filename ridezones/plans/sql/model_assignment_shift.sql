-- Rides per pair of zones under zones-2024-03 and zones-2024-06.
WITH p AS (SELECT lat, lon FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
n AS (SELECT (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-03'
              ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid_a,
             (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
              ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid_b
      FROM p)
SELECT cid_a, cid_b, count(*) AS rides FROM n GROUP BY cid_a, cid_b
