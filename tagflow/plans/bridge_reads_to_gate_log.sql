-- Fixed-reader tag-log rows from staged reads, located by reader site.
SELECT r.seq, 0 AS pos, 'large' AS log_kind, r.id AS log_id, r.epc AS rfid_id, r.hardwareKey,
       (CASE WHEN regexp_full_match(r.read_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN coalesce(try_strptime(r.read_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(r.read_timestamp, '%Y-%m-%dT%H:%M:%S')) WHEN regexp_full_match(r.read_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(r.read_timestamp, '%Y/%m/%d %H:%M:%S') END) AS received_at, s.listing_id, s.warehouse_name, false AS processed
FROM tag_reads r LEFT JOIN reader_sites s ON r.hardwareKey = s.hardwareKey
