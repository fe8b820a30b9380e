WITH copies AS (
  SELECT measurement_id, count(*) AS copies FROM radon_readings GROUP BY measurement_id HAVING count(*) > 1
),
variants AS (
  SELECT measurement_id, count(*) AS variants FROM (
    SELECT DISTINCT canton, building_id, egid, town_id, measurement_id, measurement_type, start_date,
           end_date, room_type, occupancy, floor_no, exposure, concentration, validated
    FROM radon_readings) d
  GROUP BY measurement_id
)
SELECT c.measurement_id, CAST(c.copies AS BIGINT) AS copies, CAST(v.variants AS BIGINT) AS variants
FROM copies c JOIN variants v USING (measurement_id)
