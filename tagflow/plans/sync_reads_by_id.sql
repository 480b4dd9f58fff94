-- Read-log rows of a first sync: pending reads with an id, one per id (lowest seq).
SELECT seq, id, read_timestamp, hardwareKey, commandCode, tagRecNums, epc, antNo, len, false AS processed
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM tag_reads
      WHERE processed = false AND id IS NOT NULL AND id <> '') WHERE rn = 1
