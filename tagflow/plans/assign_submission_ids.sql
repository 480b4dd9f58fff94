-- A usable log_id for every handheld and picking staging row.
SELECT 'handheld_submissions' AS source_table, seq,
  CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_hs' || CAST(seq AS VARCHAR) ELSE log_id END AS log_id,
  (log_id IS NULL OR log_id = '') AS generated FROM handheld_submissions
UNION ALL
SELECT 'picking_details', seq,
  CASE WHEN log_id IS NULL OR log_id = '' THEN 'log_pd' || CAST(seq AS VARCHAR) ELSE log_id END,
  (log_id IS NULL OR log_id = '') FROM picking_details
