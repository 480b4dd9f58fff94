-- Skip-log rows within 30 days of the run.
SELECT * FROM skipped_tags WHERE logged_at >= TIMESTAMPTZ '2026-07-05 00:00:00+00' - INTERVAL 30 DAY
