-- Newest pending read per reader and tag.
SELECT seq, id, read_timestamp, hardwareKey, commandCode, tagRecNums, epc, antNo, len, false AS processed
FROM (SELECT *, row_number() OVER (PARTITION BY hardwareKey, epc
        ORDER BY (CASE WHEN regexp_full_match(read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(read_timestamp, '%Y/%m/%d %H:%M:%S') END) DESC NULLS LAST, seq DESC) AS rn
      FROM tag_reads WHERE processed = false) WHERE rn = 1
