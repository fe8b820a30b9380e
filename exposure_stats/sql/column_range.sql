SELECT min(start_date) AS min_start_date, max(start_date) AS max_start_date, min(end_date) AS min_end_date, max(end_date) AS max_end_date, min(floor_no) AS min_floor_no, max(floor_no) AS max_floor_no, min(concentration) AS min_concentration, CASE WHEN bool_or(isnan(concentration)) THEN CAST('NaN' AS DOUBLE) ELSE max(concentration) END AS max_concentration, min(measurement_id) AS min_measurement_id, max(measurement_id) AS max_measurement_id FROM radon_readings
