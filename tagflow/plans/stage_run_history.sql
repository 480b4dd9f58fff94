SELECT run_ts, stage, status, pending, updated, skipped,
       count(*) OVER (PARTITION BY run_ts, stage) AS attempts
FROM refresh_summaries
QUALIFY row_number() OVER (PARTITION BY run_ts, stage ORDER BY seq DESC) = 1
