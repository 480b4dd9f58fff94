-- One row per distinct reject with first and last time logged.
SELECT log_type, log_id, rfid_id, reason, min(received_at) AS received_at, min(logged_at) AS first_logged,
  max(logged_at) AS last_logged, count(*) AS times
FROM skipped_tags GROUP BY ALL
