-- Rides per cleaned base code (trimmed, upper case, leading B-digits code) and zone, with the zone's share.
WITH labelled AS (
  SELECT nullif(regexp_extract(upper(trim(p.base)), '^(B[0-9]+)', 1), '') AS base_code,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon)),
g AS (SELECT base_code, cid, count(*) AS rides FROM labelled GROUP BY base_code, cid)
SELECT base_code, cid, rides, rides / sum(rides) OVER (PARTITION BY base_code) AS share FROM g
