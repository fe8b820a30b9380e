SELECT CAST(trunc(town_code) AS BIGINT) AS town_id, CAST(trunc(population) AS BIGINT) AS population FROM town_populations
