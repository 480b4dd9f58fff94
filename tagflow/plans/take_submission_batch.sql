-- The 10 oldest pending submissions with their rank.
SELECT seq, log_id, CAST(rank AS INTEGER) AS rank FROM (
  SELECT seq, log_id, row_number() OVER (ORDER BY seq) AS rank FROM handheld_submissions WHERE processed = false)
WHERE rank <= 10
