-- Busiest hour per zone, lowest hour on a tie.
WITH labelled AS (SELECT p.dt, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
g AS (SELECT cid, CAST(hour(dt) AS INTEGER) AS hr, count(*) AS n FROM labelled
      WHERE cid IS NOT NULL AND dt IS NOT NULL GROUP BY cid, hour(dt)),
r AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY n DESC, hr) AS rn,
             sum(n) OVER (PARTITION BY cid) AS rides FROM g)
SELECT cid, hr AS peak_hr, n AS peak_rides, CAST(rides AS BIGINT) AS rides FROM r WHERE rn = 1
