SELECT CAST(count(*) FILTER (WHERE concentration = 0) AS BIGINT) AS zero_readings,
       CAST(count(*) FILTER (WHERE concentration < 0) AS BIGINT) AS negative_readings,
       CAST(count(*) FILTER (WHERE isnan(concentration)) AS BIGINT) AS nan_readings
FROM radon_readings
