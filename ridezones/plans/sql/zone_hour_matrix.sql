-- Rides per zone and hour of day as one row per zone, with rides without a time and the total.
WITH labelled AS (
  SELECT p.dt,
         (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06'
          ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1) AS cid
  FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT cid,
       count(*) FILTER (WHERE hour(dt) = 0) AS h00,
       count(*) FILTER (WHERE hour(dt) = 1) AS h01,
       count(*) FILTER (WHERE hour(dt) = 2) AS h02,
       count(*) FILTER (WHERE hour(dt) = 3) AS h03,
       count(*) FILTER (WHERE hour(dt) = 4) AS h04,
       count(*) FILTER (WHERE hour(dt) = 5) AS h05,
       count(*) FILTER (WHERE hour(dt) = 6) AS h06,
       count(*) FILTER (WHERE hour(dt) = 7) AS h07,
       count(*) FILTER (WHERE hour(dt) = 8) AS h08,
       count(*) FILTER (WHERE hour(dt) = 9) AS h09,
       count(*) FILTER (WHERE hour(dt) = 10) AS h10,
       count(*) FILTER (WHERE hour(dt) = 11) AS h11,
       count(*) FILTER (WHERE hour(dt) = 12) AS h12,
       count(*) FILTER (WHERE hour(dt) = 13) AS h13,
       count(*) FILTER (WHERE hour(dt) = 14) AS h14,
       count(*) FILTER (WHERE hour(dt) = 15) AS h15,
       count(*) FILTER (WHERE hour(dt) = 16) AS h16,
       count(*) FILTER (WHERE hour(dt) = 17) AS h17,
       count(*) FILTER (WHERE hour(dt) = 18) AS h18,
       count(*) FILTER (WHERE hour(dt) = 19) AS h19,
       count(*) FILTER (WHERE hour(dt) = 20) AS h20,
       count(*) FILTER (WHERE hour(dt) = 21) AS h21,
       count(*) FILTER (WHERE hour(dt) = 22) AS h22,
       count(*) FILTER (WHERE hour(dt) = 23) AS h23,
       count(*) FILTER (WHERE dt IS NULL) AS no_time,
       count(*) AS total
FROM labelled GROUP BY cid
