-- Pending rows under NOT IN semantics per stage type.
SELECT l.seq, l.log_kind, l.log_id, l.rfid_id FROM tag_log l
WHERE l.processed = false AND (
  (l.log_kind = 'picking' AND l.log_id NOT IN (SELECT log_id FROM processed_ledger WHERE log_type = 'picking'))
  OR (l.log_kind <> 'picking' AND l.log_id NOT IN (SELECT log_id FROM processed_ledger WHERE log_type = 'receiving'))
  OR (l.log_id IS NULL AND NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_type = (CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END))))
