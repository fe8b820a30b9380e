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
)
SELECT 'validated' AS rule, CAST(count(*) FILTER (WHERE NOT validated) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT validated) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'occupied' AS rule, CAST(count(*) FILTER (WHERE NOT occupied) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT occupied) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'measured' AS rule, CAST(count(*) FILTER (WHERE NOT measured) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT measured) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'known_town' AS rule, CAST(count(*) FILTER (WHERE NOT known_town) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT known_town) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'floor_range' AS rule, CAST(count(*) FILTER (WHERE NOT floor_range) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT floor_range) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'not_superseded' AS rule, CAST(count(*) FILTER (WHERE NOT not_superseded) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT not_superseded) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'positive' AS rule, CAST(count(*) FILTER (WHERE NOT positive) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT positive) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
UNION ALL
SELECT 'before_cutoff' AS rule, CAST(count(*) FILTER (WHERE NOT before_cutoff) AS BIGINT) AS failed, CAST(count(*) FILTER (WHERE NOT before_cutoff) AS DOUBLE) / nullif(count(*), 0) AS share FROM flags
