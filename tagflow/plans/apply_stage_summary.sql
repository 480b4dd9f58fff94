-- What each inventory-update stage would do now.
WITH st(stage, kind) AS (VALUES ('receive_small', 'small'), ('receive_large', 'large'), ('apply_picking', 'picking')),
p AS (SELECT *, ((rfid_id IS NOT NULL AND rfid_id <> '') AND (listing_id IS NOT NULL AND listing_id <> '') AND (warehouse_name IS NOT NULL AND warehouse_name <> '')) AS valid FROM (SELECT l.* FROM tag_log l WHERE l.processed = false AND NOT EXISTS (
  SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id
    AND p.log_type = CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END))),
tags AS (SELECT log_kind, rfid_id, count(*) AS n FROM p WHERE valid GROUP BY log_kind, rfid_id),
inv AS (SELECT DISTINCT rfid_id FROM tag_inventory)
SELECT st.stage,
  (SELECT count(*) FROM p WHERE log_kind = st.kind) AS pending,
  (SELECT count(*) FROM p WHERE log_kind = st.kind AND valid) AS valid,
  (SELECT count(*) FROM p WHERE log_kind = st.kind AND NOT valid) AS invalid,
  (SELECT count(*) FROM p WHERE log_kind = st.kind AND valid) AS updated,
  (SELECT count(*) FROM tags WHERE log_kind = st.kind) AS tags,
  (SELECT count(*) FROM tags WHERE log_kind = st.kind AND rfid_id IN (SELECT rfid_id FROM inv)) AS matched,
  (SELECT count(*) FROM tags WHERE log_kind = st.kind AND rfid_id NOT IN (SELECT rfid_id FROM inv)) AS unmatched,
  (SELECT count(*) FROM tags WHERE log_kind = st.kind AND n > 1) AS conflicts
FROM st
