-- Tags read more than 10 times by one reader within an hour.
SELECT hardwareKey, epc, date_trunc('hour', read_time) AS hour, count(*) AS reads, count(DISTINCT read_timestamp) AS bursts
FROM (SELECT *, (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS read_time FROM tag_reads) WHERE read_time IS NOT NULL AND (epc IS NOT NULL AND epc <> '') GROUP BY ALL HAVING count(*) > 10
