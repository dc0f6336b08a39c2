-- Seeded hash split of pickups: 'train' below b3333333, else 'test'.
SELECT trip_id,
       CASE WHEN substr(md5('5043:' || CAST(trip_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END AS part
FROM pickups
