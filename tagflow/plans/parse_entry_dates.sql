-- Entry dates parsed as year/month/day with an optional time.
SELECT transaction_id, entry_date, (CASE WHEN regexp_full_match(entry_date, '\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?') THEN coalesce(try_strptime(entry_date, '%Y/%m/%d %H:%M:%S'), try_strptime(entry_date, '%Y/%m/%d')) END) AS entry_ts, (CASE WHEN regexp_full_match(entry_date, '\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?') THEN coalesce(try_strptime(entry_date, '%Y/%m/%d %H:%M:%S'), try_strptime(entry_date, '%Y/%m/%d')) END) IS NOT NULL AS ok
FROM stock_entries
