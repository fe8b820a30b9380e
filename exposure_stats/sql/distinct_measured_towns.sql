SELECT town_id, CAST(count(*) AS BIGINT) AS readings
FROM radon_readings WHERE town_id IS NOT NULL GROUP BY town_id
