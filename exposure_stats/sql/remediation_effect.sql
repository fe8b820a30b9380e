WITH usable AS (
  SELECT * FROM radon_readings
  WHERE validated = 'Y' AND concentration > 0 AND NOT isnan(concentration)
),
per_building AS (
  SELECT building_id,
         count(*) FILTER (WHERE measurement_type = 'Messung') AS ordinary_readings,
         count(*) FILTER (WHERE measurement_type = 'Messung nach der Sanierung') AS after_readings,
         avg(concentration) FILTER (WHERE measurement_type = 'Messung') AS ordinary_mean,
         avg(concentration) FILTER (WHERE measurement_type = 'Messung nach der Sanierung') AS after_mean
  FROM usable GROUP BY building_id
)
SELECT building_id, CAST(ordinary_readings AS BIGINT) AS ordinary_readings,
       CAST(after_readings AS BIGINT) AS after_readings, ordinary_mean, after_mean,
       after_mean / ordinary_mean AS ratio
FROM per_building WHERE ordinary_readings > 0 AND after_readings > 0
