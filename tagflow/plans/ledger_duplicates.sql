-- Ledger entries recorded more than once.
SELECT log_id, rfid_id, log_type, count(*) AS copies, min(processed_at) AS first_processed, max(processed_at) AS last_processed
FROM processed_ledger GROUP BY ALL HAVING count(*) > 1
