-- Sessions of one tag at one reader split by gaps over 15 minutes.
WITH r AS (SELECT hardwareKey, epc, read_time, seq FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE read_time IS NOT NULL AND (epc IS NOT NULL AND epc <> '')),
p AS (SELECT *, lag(read_time) OVER (PARTITION BY hardwareKey, epc ORDER BY read_time, seq) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR read_time - prev > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY hardwareKey, epc ORDER BY read_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT hardwareKey, epc, min(read_time) AS session_start, max(read_time) AS session_end, count(*) AS reads
FROM s GROUP BY hardwareKey, epc, sid
