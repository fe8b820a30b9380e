SELECT 'canton' AS column_name, CAST(count(*) FILTER (WHERE canton IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'egid' AS column_name, CAST(count(*) FILTER (WHERE egid IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'town_id' AS column_name, CAST(count(*) FILTER (WHERE town_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'measurement_id' AS column_name, CAST(count(*) FILTER (WHERE measurement_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'measurement_type' AS column_name, CAST(count(*) FILTER (WHERE measurement_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'start_date' AS column_name, CAST(count(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'end_date' AS column_name, CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'room_type' AS column_name, CAST(count(*) FILTER (WHERE room_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'occupancy' AS column_name, CAST(count(*) FILTER (WHERE occupancy IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'floor_no' AS column_name, CAST(count(*) FILTER (WHERE floor_no IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'exposure' AS column_name, CAST(count(*) FILTER (WHERE exposure IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'concentration' AS column_name, CAST(count(*) FILTER (WHERE concentration IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
UNION ALL
SELECT 'validated' AS column_name, CAST(count(*) FILTER (WHERE validated IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM radon_readings
