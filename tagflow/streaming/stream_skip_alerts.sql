-- Hourly windows in which rejects of one stage and reason exceed 100.
SELECT date_trunc('hour', logged_at) AS window_start, date_trunc('hour', logged_at) + INTERVAL 1 HOUR AS window_end,
  log_type, reason, count(*) AS skips
FROM skipped_tags GROUP BY ALL HAVING count(*) > 100
