WITH flags AS (
  SELECT r.canton,
    coalesce(r.validated = 'Y', false) AS validated,
    coalesce(r.occupancy IN ('YES_LONG', 'YES_SHORT'), false) AS occupied,
    r.concentration IS NOT NULL AS measured,
    (r.town_id IS NULL OR EXISTS (SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id)) AS known_town,
    (r.floor_no IS NULL OR r.floor_no BETWEEN 0 AND 20) AS floor_range,
    NOT (coalesce(r.measurement_type = 'Messung', false) AND EXISTS (SELECT 1 FROM radon_readings a WHERE a.building_id = r.building_id
                   AND a.measurement_type = 'Messung nach der Sanierung')) AS not_superseded,
    (r.concentration IS NULL OR (r.concentration > 0 AND NOT isnan(r.concentration))) AS positive,
    (r.end_date IS NULL OR r.end_date < DATE '2004-01-01') AS before_cutoff
  FROM radon_readings r
),
combos AS (
  SELECT list_filter([CASE WHEN NOT validated THEN 'validated' END, CASE WHEN NOT occupied THEN 'occupied' END, CASE WHEN NOT measured THEN 'measured' END, CASE WHEN NOT known_town THEN 'known_town' END, CASE WHEN NOT floor_range THEN 'floor_range' END, CASE WHEN NOT not_superseded THEN 'not_superseded' END, CASE WHEN NOT positive THEN 'positive' END], lambda x: x IS NOT NULL) AS failed_rules FROM flags
)
SELECT failed_rules, CAST(len(failed_rules) AS INTEGER) AS rule_count, CAST(count(*) AS BIGINT) AS readings
FROM combos GROUP BY failed_rules
