-- First three distinct rides of each zone by time, then trip id.
WITH labelled AS (SELECT DISTINCT p.trip_id, p.dt, p.lat, p.lon, p.base, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
r AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY dt, trip_id) AS rn FROM labelled
      WHERE cid IS NOT NULL AND dt IS NOT NULL)
SELECT cid, CAST(rn AS INTEGER) AS rank, trip_id, dt, lat, lon, base FROM r WHERE rn <= 3
