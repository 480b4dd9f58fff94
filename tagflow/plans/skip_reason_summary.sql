-- Daily rejects per stage and reason: raw, distinct and submissions.
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, log_type, reason, count(*) AS skips,
  count(DISTINCT (log_id, rfid_id)) AS distinct_rows, count(DISTINCT log_id) AS submissions
FROM skipped_tags GROUP BY ALL
