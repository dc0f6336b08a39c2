-- First two scored rides with their centre in time order (null time first).
WITH labelled AS (SELECT p.trip_id, p.dt, p.lat, p.lon, p.base, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
s AS (SELECT l.*, c.clat, c.clon FROM labelled l
      JOIN zone_centres c ON c.model_id = 'zones-2024-06' AND c.cid = l.cid)
SELECT row_number() OVER (ORDER BY dt NULLS FIRST, trip_id) AS seq, trip_id, dt, lat, lon, base, cid, clat, clon
FROM s ORDER BY dt NULLS FIRST, trip_id LIMIT 2
