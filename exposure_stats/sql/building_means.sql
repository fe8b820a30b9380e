WITH eligible AS (
  SELECT r.* FROM radon_readings r
  WHERE coalesce(r.validated = 'Y', false)
    AND coalesce(r.occupancy IN ('YES_LONG', 'YES_SHORT'), false)
    AND r.concentration IS NOT NULL
    AND (r.town_id IS NULL OR EXISTS (SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id))
    AND (r.floor_no IS NULL OR r.floor_no BETWEEN 0 AND 20)
    AND NOT (coalesce(r.measurement_type = 'Messung', false) AND EXISTS (SELECT 1 FROM radon_readings a WHERE a.building_id = r.building_id
                   AND a.measurement_type = 'Messung nach der Sanierung'))
    AND (r.concentration IS NULL OR (r.concentration > 0 AND NOT isnan(r.concentration)))
),
census_floors AS (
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
),
floors AS (SELECT canton, mean_floor FROM census_floors WHERE census_year = 2020),
corrected AS (
  SELECT e.*, f.mean_floor,
         CASE WHEN e.floor_no IS NULL THEN e.concentration
              ELSE e.concentration * exp(-0.19 * (f.mean_floor - e.floor_no)) END AS corrected
  FROM eligible e LEFT JOIN floors f ON f.canton = e.canton
)
SELECT building_id, town_id, avg(corrected) AS building_mean, CAST(count(*) AS BIGINT) AS readings
FROM corrected GROUP BY building_id, town_id
