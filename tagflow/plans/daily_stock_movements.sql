-- Inbound, outbound and net quantity per warehouse, SKU and entry day.
SELECT warehouse_id, sku_name, day, inbound, outbound, inbound - outbound AS net, entries FROM (SELECT warehouse_id, sku_name, CAST((CASE WHEN regexp_full_match(entry_date, '\d{4}/\d{1,2}/\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?') THEN coalesce(try_strptime(entry_date, '%Y/%m/%d %H:%M:%S'), try_strptime(entry_date, '%Y/%m/%d')) END) AS DATE) AS day,
    CAST(coalesce(sum(qty) FILTER (WHERE category IN ('1_通常入庫', '2_追加発注入庫')), 0) AS BIGINT) AS inbound,
    CAST(coalesce(sum(qty) FILTER (WHERE category IN ('3_通常出庫', '4_横持ち出庫', '5_不具合品')), 0) AS BIGINT) AS outbound,
    count(DISTINCT transaction_id) AS entries
   FROM (SELECT transaction_id, entry_date, user_name, warehouse_id, warehouse_name, category, sku_name, (CASE WHEN regexp_full_match(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS BIGINT) END) AS qty FROM (UNPIVOT (SELECT transaction_id, entry_date, user_name, warehouse_id, warehouse_name, category, BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel, tick FROM (SELECT * FROM stock_entries WHERE category IN ('1_通常入庫', '2_追加発注入庫', '3_通常出庫', '4_横持ち出庫', '5_不具合品'))) ON BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel INTO NAME sku_name VALUE cell)
   WHERE coalesce((CASE WHEN regexp_full_match(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS BIGINT) END), 0) <> 0) GROUP BY ALL)
