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
)
SELECT * FROM chains
