-- Skipped rows that are valid now and not ledgered.
SELECT l.seq, l.log_kind, l.log_id, l.rfid_id FROM tag_log l
WHERE ((l.rfid_id IS NOT NULL AND l.rfid_id <> '') AND (l.listing_id IS NOT NULL AND l.listing_id <> '') AND (l.warehouse_name IS NOT NULL AND l.warehouse_name <> ''))
  AND EXISTS (SELECT 1 FROM skipped_tags s WHERE s.log_id IS NOT DISTINCT FROM l.log_id
      AND s.rfid_id IS NOT DISTINCT FROM l.rfid_id AND s.log_type IS NOT DISTINCT FROM (CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END))
  AND NOT EXISTS (SELECT 1 FROM processed_ledger p WHERE p.log_id IS NOT DISTINCT FROM l.log_id
      AND p.rfid_id IS NOT DISTINCT FROM l.rfid_id AND p.log_type IS NOT DISTINCT FROM (CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END))
