-- Zone with most rides per hour, lowest cid on a tie.
WITH labelled AS (SELECT p.dt, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
g AS (SELECT CAST(hour(dt) AS INTEGER) AS hr, cid, count(*) AS n FROM labelled
      WHERE cid IS NOT NULL AND dt IS NOT NULL GROUP BY hour(dt), cid),
r AS (SELECT *, row_number() OVER (PARTITION BY hr ORDER BY n DESC, cid) AS rn,
             sum(n) OVER (PARTITION BY hr) AS total FROM g)
SELECT hr, cid, n AS rides, CAST(total AS BIGINT) AS total FROM r WHERE rn = 1
