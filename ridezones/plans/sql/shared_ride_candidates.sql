-- For each ride, the three nearest others within 0.005 degrees and five minutes.
WITH r AS (SELECT DISTINCT trip_id, dt, lat, lon FROM pickups WHERE dt IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
p AS (SELECT a.trip_id, b.trip_id AS other_trip_id, round(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)), 6) AS distance,
    abs(epoch_us(a.dt) - epoch_us(b.dt)) / 1e6 AS seconds
  FROM r a JOIN r b ON b.dt BETWEEN a.dt - INTERVAL 5 MINUTE AND a.dt + INTERVAL 5 MINUTE AND a.trip_id <> b.trip_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY distance, seconds, other_trip_id) AS place FROM p WHERE distance <= 0.005)
SELECT trip_id, CAST(place AS INTEGER) AS place, other_trip_id, distance, seconds FROM ranked WHERE place <= 3
