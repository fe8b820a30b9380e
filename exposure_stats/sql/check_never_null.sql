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
)
SELECT count(*) FILTER (WHERE building_id IS NULL OR concentration IS NULL OR town_id IS NULL
                          OR canton IS NULL OR measurement_id IS NULL) = 0 AS passed,
       CAST(count(*) FILTER (WHERE building_id IS NULL OR concentration IS NULL OR town_id IS NULL
                               OR canton IS NULL OR measurement_id IS NULL) AS BIGINT) AS null_rows
FROM eligible
