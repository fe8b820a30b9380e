WITH eligible AS (
  SELECT r.* FROM radon_readings r
  WHERE coalesce(r.validated = 'Y', false)
    AND coalesce(r.occupancy IN ('YES_LONG', 'YES_SHORT'), false)
    AND r.concentration IS NOT NULL
    AND (r.town_id IS NULL OR EXISTS (SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id))
    AND (r.floor_no IS NULL OR r.floor_no BETWEEN 0 AND 20)
    AND NOT (coalesce(r.measurement_type = 'Messung', false) AND EXISTS (SELECT 1 FROM radon_readings a WHERE a.building_id = r.building_id
                   AND a.measurement_type = 'Messung nach der Sanierung'))
    AND (r.concentration IS NULL OR (r.concentration > 0 AND NOT isnan(r.concentration)))
    AND (r.end_date IS NULL OR r.end_date < DATE '2004-01-01')
),
floors AS (SELECT canton, mean_floor FROM canton_floor_2004),
corrected AS (
  SELECT e.*, f.mean_floor,
         CASE WHEN e.floor_no IS NULL THEN e.concentration
              ELSE e.concentration * exp(-0.19 * (f.mean_floor - e.floor_no)) END AS corrected
  FROM eligible e LEFT JOIN floors f ON f.canton = e.canton
),
buildings AS (
  SELECT building_id, town_id, avg(corrected) AS building_value FROM corrected GROUP BY building_id, town_id
),
towns AS (
  SELECT town_id, avg(building_value) AS town_mean FROM buildings GROUP BY town_id
),
result AS (
  SELECT sum(p.population * t.town_mean) / sum(p.population) AS national_mean,
         CAST(coalesce(sum(p.population), 0) AS BIGINT) AS covered_population
  FROM towns t JOIN town_populations p ON p.town_code = t.town_id
)
SELECT * FROM result
