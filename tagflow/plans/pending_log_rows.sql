-- Tag-log rows not yet applied.
SELECT seq, log_kind, log_id, rfid_id FROM (SELECT l.* FROM tag_log l WHERE l.processed = false AND NOT EXISTS (
  SELECT 1 FROM processed_ledger p WHERE p.log_id = l.log_id
    AND p.log_type = CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END))
