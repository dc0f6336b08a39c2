-- Nearest zones-2024-03 centre of each zones-2024-06 centre.
SELECT b.cid,
       (SELECT a.cid FROM zone_centres a WHERE a.model_id = 'zones-2024-03'
        ORDER BY (b.clat - a.clat) * (b.clat - a.clat) + (b.clon - a.clon) * (b.clon - a.clon), a.cid LIMIT 1) AS old_cid,
       (SELECT min(sqrt((b.clat - a.clat) * (b.clat - a.clat) + (b.clon - a.clon) * (b.clon - a.clon)))
        FROM zone_centres a WHERE a.model_id = 'zones-2024-03') AS shift
FROM zone_centres b WHERE b.model_id = 'zones-2024-06'
