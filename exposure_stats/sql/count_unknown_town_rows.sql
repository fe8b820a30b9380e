SELECT CAST(count(*) AS BIGINT) AS rows
FROM radon_readings r
WHERE r.town_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id)
