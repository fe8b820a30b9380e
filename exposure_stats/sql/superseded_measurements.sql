SELECT DISTINCT r.measurement_id, r.building_id
FROM radon_readings r
WHERE r.measurement_type = 'Messung'
  AND EXISTS (SELECT 1 FROM radon_readings a
              WHERE a.building_id = r.building_id
                AND a.measurement_type = 'Messung nach der Sanierung')
