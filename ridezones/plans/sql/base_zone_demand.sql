-- Rides per base and zone with the zone's share of the base.
WITH labelled AS (SELECT p.base, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
g AS (SELECT base, cid, count(*) AS rides FROM labelled WHERE cid IS NOT NULL GROUP BY base, cid)
SELECT base, cid, rides, rides / sum(rides) OVER (PARTITION BY base) AS share FROM g
