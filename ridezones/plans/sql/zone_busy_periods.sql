-- Spells of hours in which a zone has more than 1.5 times its mean count of an hour with rides.
WITH r AS (SELECT DISTINCT trip_id, dt, lat, lon FROM pickups WHERE dt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
z AS (SELECT r.dt, (SELECT c.cid FROM zone_centres c WHERE c.model_id = 'zones-2024-06' ORDER BY (r.lat - c.clat) * (r.lat - c.clat) + (r.lon - c.clon) * (r.lon - c.clon), c.cid LIMIT 1) AS cid FROM r),
h AS (SELECT cid, date_trunc('hour', dt) AS hour, count(*) AS n FROM z GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, avg(n) OVER (PARTITION BY cid) AS mean FROM h) WHERE n > 1.5 * mean),
s AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY cid ORDER BY hour) AS spell FROM b)
SELECT cid, min(hour) AS starts, max(hour) + INTERVAL 1 HOUR AS ends, CAST(sum(n) AS BIGINT) AS rides, max(n) AS peak FROM s GROUP BY cid, spell
