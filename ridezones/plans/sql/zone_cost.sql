-- Per zone: rides, squared-distance sum, mean and largest distance to the centre.
WITH labelled AS (SELECT p.lat, p.lon, CASE WHEN p.lat IS NULL OR p.lon IS NULL OR isnan(p.lat) OR isnan(p.lon) THEN NULL ELSE (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) END AS cid FROM pickups p),
d AS (SELECT l.cid, (l.lat - c.clat) * (l.lat - c.clat) + (l.lon - c.clon) * (l.lon - c.clon) AS d2
      FROM labelled l JOIN zone_centres c ON c.model_id = 'zones-2024-06' AND c.cid = l.cid)
SELECT cid, count(*) AS rides, sum(d2) AS sse, avg(sqrt(d2)) AS mean_dist, max(sqrt(d2)) AS max_dist
FROM d GROUP BY cid
