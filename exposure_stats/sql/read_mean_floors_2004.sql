SELECT canton, mean_floor FROM canton_floor_2004
