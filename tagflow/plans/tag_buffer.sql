-- One buffer entry per EPC with first and last read time.
SELECT epc, min(read_time) AS first_read, max(read_time) AS last_read, count(*) AS reads, count(DISTINCT hardwareKey) AS readers
FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE (epc IS NOT NULL AND epc <> '') GROUP BY epc
