-- The centres of zones-2024-06, as a stored and reloaded model must return them.
SELECT cid, clat, clon FROM zone_centres WHERE model_id = 'zones-2024-06'
