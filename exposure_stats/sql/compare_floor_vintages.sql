WITH census_floors AS (
  SELECT census_year, canton,
         sum(storeys * buildings) / nullif(sum(buildings), 0) / 2 AS mean_floor
  FROM (
    SELECT census_year,
        CASE canton_full_name
          WHEN 'Aargau' THEN 'AG'
          WHEN 'Appenzell Innerrhoden' THEN 'AI'
          WHEN 'Appenzell Ausserrhoden' THEN 'AR'
          WHEN 'Bern / Berne' THEN 'BE'
          WHEN 'Basel-Landschaft' THEN 'BL'
          WHEN 'Basel-Stadt' THEN 'BS'
          WHEN 'Fribourg / Freiburg' THEN 'FR'
          WHEN 'Genève' THEN 'GE'
          WHEN 'Glarus' THEN 'GL'
          WHEN 'Graubünden / Grigioni / Grischun' THEN 'GR'
          WHEN 'Jura' THEN 'JU'
          WHEN 'Luzern' THEN 'LU'
          WHEN 'Neuchâtel' THEN 'NE'
          WHEN 'Nidwalden' THEN 'NW'
          WHEN 'Obwalden' THEN 'OW'
          WHEN 'St. Gallen' THEN 'SG'
          WHEN 'Schaffhausen' THEN 'SH'
          WHEN 'Solothurn' THEN 'SO'
          WHEN 'Schwyz' THEN 'SZ'
          WHEN 'Thurgau' THEN 'TG'
          WHEN 'Ticino' THEN 'TI'
          WHEN 'Uri' THEN 'UR'
          WHEN 'Vaud' THEN 'VD'
          WHEN 'Valais / Wallis' THEN 'VS'
          WHEN 'Zug' THEN 'ZG'
          WHEN 'Zürich' THEN 'ZH'
        END AS canton,
        CAST(CASE WHEN starts_with(storey_label, '10') THEN 10
                  ELSE CAST(substr(storey_label, 1, 1) AS INTEGER) END AS DOUBLE) AS storeys,
        CAST(buildings AS DOUBLE) AS buildings
    FROM storey_census
  ) c
  GROUP BY census_year, canton
)
SELECT canton,
       (SELECT mean_floor FROM canton_floor_2004 f WHERE f.canton = k.canton) AS floor_2004,
       (SELECT mean_floor FROM census_floors c WHERE c.canton = k.canton AND c.census_year = 2009) AS floor_2009,
       (SELECT mean_floor FROM census_floors c WHERE c.canton = k.canton AND c.census_year = 2020) AS floor_2020
FROM (SELECT canton FROM canton_floor_2004
      UNION SELECT canton FROM census_floors WHERE census_year IN (2009, 2020)) k
