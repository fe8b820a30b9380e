SELECT 'radon_readings' AS table_name, 'rows' AS check_name, CAST(NULL AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS actual, count(*) > 0 AS passed FROM radon_readings
UNION ALL
SELECT 'radon_readings', 'not_null:canton', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE canton IS NULL) AS BIGINT), count(*) FILTER (WHERE canton IS NULL) = 0 FROM radon_readings
UNION ALL
SELECT 'radon_readings', 'not_null:building_id', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT), count(*) FILTER (WHERE building_id IS NULL) = 0 FROM radon_readings
UNION ALL
SELECT 'radon_readings', 'not_null:measurement_id', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE measurement_id IS NULL) AS BIGINT), count(*) FILTER (WHERE measurement_id IS NULL) = 0 FROM radon_readings
UNION ALL
SELECT 'radon_readings', 'unique:measurement_id', CAST(0 AS BIGINT), CAST(count(*) - count(DISTINCT measurement_id) - max(CASE WHEN measurement_id IS NULL THEN 1 ELSE 0 END) AS BIGINT), count(*) - count(DISTINCT measurement_id) - max(CASE WHEN measurement_id IS NULL THEN 1 ELSE 0 END) = 0 FROM radon_readings
UNION ALL
SELECT 'town_populations' AS table_name, 'rows' AS check_name, CAST(NULL AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS actual, count(*) > 0 AS passed FROM town_populations
UNION ALL
SELECT 'town_populations', 'not_null:town_code', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE town_code IS NULL) AS BIGINT), count(*) FILTER (WHERE town_code IS NULL) = 0 FROM town_populations
UNION ALL
SELECT 'town_populations', 'not_null:population', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT), count(*) FILTER (WHERE population IS NULL) = 0 FROM town_populations
UNION ALL
SELECT 'town_populations', 'unique:town_code', CAST(0 AS BIGINT), CAST(count(*) - count(DISTINCT town_code) - max(CASE WHEN town_code IS NULL THEN 1 ELSE 0 END) AS BIGINT), count(*) - count(DISTINCT town_code) - max(CASE WHEN town_code IS NULL THEN 1 ELSE 0 END) = 0 FROM town_populations
UNION ALL
SELECT 'storey_census' AS table_name, 'rows' AS check_name, CAST(NULL AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS actual, count(*) > 0 AS passed FROM storey_census
UNION ALL
SELECT 'storey_census', 'not_null:census_year', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE census_year IS NULL) AS BIGINT), count(*) FILTER (WHERE census_year IS NULL) = 0 FROM storey_census
UNION ALL
SELECT 'storey_census', 'not_null:canton_full_name', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE canton_full_name IS NULL) AS BIGINT), count(*) FILTER (WHERE canton_full_name IS NULL) = 0 FROM storey_census
UNION ALL
SELECT 'storey_census', 'not_null:storey_label', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE storey_label IS NULL) AS BIGINT), count(*) FILTER (WHERE storey_label IS NULL) = 0 FROM storey_census
UNION ALL
SELECT 'storey_census', 'not_null:buildings', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE buildings IS NULL) AS BIGINT), count(*) FILTER (WHERE buildings IS NULL) = 0 FROM storey_census
UNION ALL
SELECT 'canton_floor_2004' AS table_name, 'rows' AS check_name, CAST(NULL AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS actual, count(*) > 0 AS passed FROM canton_floor_2004
UNION ALL
SELECT 'canton_floor_2004', 'not_null:canton', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE canton IS NULL) AS BIGINT), count(*) FILTER (WHERE canton IS NULL) = 0 FROM canton_floor_2004
UNION ALL
SELECT 'canton_floor_2004', 'not_null:mean_floor', CAST(0 AS BIGINT), CAST(count(*) FILTER (WHERE mean_floor IS NULL) AS BIGINT), count(*) FILTER (WHERE mean_floor IS NULL) = 0 FROM canton_floor_2004
