-- Pending rows per refresh stage.
WITH st(stage) AS (VALUES ('handheld_sync'), ('picking_sync'), ('receive_small'), ('receive_large'), ('apply_picking'), ('read_sync')),
c AS (
  SELECT 'handheld_sync' AS stage, count(*) AS n FROM handheld_submissions WHERE processed = false
  UNION ALL SELECT 'picking_sync', count(*) FROM picking_details WHERE selected_sku = 'END' AND is_formatted = false AND is_processing = false
  UNION ALL SELECT CASE log_kind WHEN 'small' THEN 'receive_small' WHEN 'large' THEN 'receive_large' WHEN 'picking' THEN 'apply_picking' END, count(*)
    FROM (SELECT l.* FROM tag_log l WHERE l.processed = false AND NOT EXISTS (
  SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id
    AND p.log_type = CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END)) GROUP BY log_kind
  UNION ALL SELECT 'read_sync', count(*) FROM tag_reads WHERE processed = false)
SELECT st.stage, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows FROM st LEFT JOIN c ON st.stage = c.stage GROUP BY st.stage
