-- Periods over two hours in which a reader sent nothing.
WITH t AS (SELECT DISTINCT hardwareKey, read_time FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE read_time IS NOT NULL),
g AS (SELECT hardwareKey, lag(read_time) OVER (PARTITION BY hardwareKey ORDER BY read_time) AS gap_start, read_time AS gap_end FROM t)
SELECT hardwareKey, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS hours FROM g
WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 2 HOUR
