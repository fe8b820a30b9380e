WITH chains AS (
  WITH RECURSIVE walk(old_town_id, target, hops, last_merge_date) AS (
    SELECT old_town_id, new_town_id, 1, merge_date FROM town_merges
    UNION ALL
    SELECT w.old_town_id, m.new_town_id, w.hops + 1, m.merge_date
    FROM walk w JOIN town_merges m ON m.old_town_id = w.target
  )
  SELECT old_town_id, target AS final_town_id, CAST(hops AS INTEGER) AS hops, last_merge_date
  FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM town_merges m WHERE m.old_town_id = w.target)
),
merged AS (
  SELECT canton, building_id, egid, town_id, measurement_id, measurement_type, start_date, end_date, room_type, occupancy, floor_no, exposure, concentration, validated, count(*) AS copies
  FROM radon_readings GROUP BY ALL
),
recoded AS (
  SELECT m.* REPLACE (coalesce(c.final_town_id, m.town_id) AS town_id),
         count(*) OVER (PARTITION BY m.measurement_id) > 1 AS reused
  FROM merged m LEFT JOIN chains c ON c.old_town_id = m.town_id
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
judged AS (
  SELECT r.*, list_filter([
    CASE WHEN NOT coalesce(r.validated = 'Y', false) THEN 'validated' END,
    CASE WHEN NOT coalesce(r.occupancy IN ('YES_LONG', 'YES_SHORT'), false) THEN 'occupied' END,
    CASE WHEN r.concentration IS NULL THEN 'measured' END,
    CASE WHEN r.town_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id) THEN 'known_town' END,
    CASE WHEN r.floor_no NOT BETWEEN 0 AND 20 THEN 'floor_range' END,
    CASE WHEN r.measurement_type = 'Messung' AND EXISTS (
      SELECT 1 FROM radon_readings a WHERE a.building_id = r.building_id
        AND a.measurement_type = 'Messung nach der Sanierung') THEN 'not_superseded' END,
    CASE WHEN r.concentration <= 0 OR isnan(r.concentration) THEN 'positive' END,
    CASE WHEN r.reused THEN 'reused_id' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM recoded r
)
SELECT j.canton, j.building_id, j.egid, j.town_id, j.measurement_id, j.measurement_type, j.start_date, j.end_date, j.room_type, j.occupancy, j.floor_no, j.exposure, j.concentration, j.validated, CAST(j.copies AS BIGINT) AS copies, j.problems,
  CASE WHEN len(j.problems) > 0 THEN NULL WHEN j.floor_no IS NULL THEN j.concentration
       ELSE j.concentration * exp(-0.19 * (f.mean_floor - j.floor_no)) END AS corrected
FROM judged j LEFT JOIN floors f ON f.canton = j.canton
