SELECT canton_full_name AS canton_name, storey_label, buildings FROM storey_census WHERE census_year = 2020
