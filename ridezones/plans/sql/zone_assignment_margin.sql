-- Nearest and second-nearest centre of zones-2024-06 per positioned pickup.
WITH p AS (SELECT row_number() OVER () AS rid, trip_id, lat, lon FROM pickups
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
d AS (SELECT p.rid, p.trip_id, c.cid,
             sqrt((p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon)) AS dist,
             row_number() OVER (PARTITION BY p.rid
                                ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid) AS rn
      FROM p JOIN zone_centres c ON c.model_id = 'zones-2024-06')
SELECT a.trip_id, a.cid, a.dist, b.cid AS cid2, b.dist AS dist2, b.dist - a.dist AS margin
FROM d a JOIN d b ON a.rid = b.rid AND a.rn = 1 AND b.rn = 2
