WITH usable AS (
  SELECT * FROM radon_readings
  WHERE validated = 'Y' AND concentration > 0 AND NOT isnan(concentration)
),
per_building AS (
  SELECT canton, building_id,
         count(*) FILTER (WHERE measurement_type = 'Messung') AS ordinary_readings,
         count(*) FILTER (WHERE measurement_type = 'Messung nach der Sanierung') AS after_readings,
         avg(concentration) FILTER (WHERE measurement_type = 'Messung') AS ordinary_mean,
         avg(concentration) FILTER (WHERE measurement_type = 'Messung nach der Sanierung') AS after_mean
  FROM usable GROUP BY canton, building_id
),
remediated AS (SELECT * FROM per_building WHERE ordinary_readings > 0 AND after_readings > 0),
pooled AS (
  SELECT u.canton,
         avg(u.concentration) FILTER (WHERE u.measurement_type = 'Messung') AS ordinary_mean,
         avg(u.concentration) FILTER (WHERE u.measurement_type = 'Messung nach der Sanierung') AS after_mean
  FROM usable u JOIN remediated r ON r.canton = u.canton AND r.building_id = u.building_id
  GROUP BY u.canton
)
SELECT r.canton, CAST(count(*) AS BIGINT) AS remediated_buildings,
       CAST(sum(r.ordinary_readings) AS BIGINT) AS ordinary_readings,
       CAST(sum(r.after_readings) AS BIGINT) AS after_readings,
       any_value(p.ordinary_mean) AS ordinary_mean, any_value(p.after_mean) AS after_mean,
       any_value(p.after_mean) / any_value(p.ordinary_mean) AS ratio,
       avg(r.after_mean / r.ordinary_mean) AS mean_building_ratio
FROM remediated r JOIN pooled p ON p.canton = r.canton
GROUP BY r.canton
