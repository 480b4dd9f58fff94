-- Hours in which rejects of one stage and reason exceed 100.
SELECT date_trunc('hour', logged_at) AS hour, log_type, reason, count(*) AS skips,
  count(DISTINCT (log_id, rfid_id)) AS distinct_rows
FROM skipped_tags GROUP BY ALL HAVING count(*) > 100
