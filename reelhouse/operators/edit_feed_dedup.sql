-- One row per edit id, flagged late when delivered over a day after the edit.
SELECT DISTINCT edit_id, entity, action, target_id, payload, edited_at, received_at,
  received_at > edited_at + INTERVAL 1 DAY AS late
FROM catalog_edits
