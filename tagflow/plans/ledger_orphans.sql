-- Ledger rows matching no tag-log row of their stage.
SELECT * FROM processed_ledger p WHERE NOT EXISTS (SELECT 1 FROM tag_log l
  WHERE l.log_id IS NOT DISTINCT FROM p.log_id AND l.rfid_id IS NOT DISTINCT FROM p.rfid_id
    AND (CASE WHEN l.log_kind = 'picking' THEN 'picking' ELSE 'receiving' END) IS NOT DISTINCT FROM p.log_type)
