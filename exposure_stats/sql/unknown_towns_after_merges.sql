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
remapped AS (
  SELECT canton, building_id, egid, coalesce(c.final_town_id, r.town_id) AS town_id, measurement_id,
         measurement_type, start_date, end_date, room_type, occupancy, floor_no, exposure,
         concentration, validated
  FROM radon_readings r LEFT JOIN chains c ON c.old_town_id = r.town_id
)
SELECT r.town_id, CAST(count(*) AS BIGINT) AS readings
FROM remapped r WHERE r.town_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM town_populations p WHERE p.town_code = r.town_id)
GROUP BY r.town_id
