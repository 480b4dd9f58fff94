-- SKU cells that are not blank yet do not parse as whole quantities.
SELECT transaction_id, warehouse_id, category, sku_name, cell FROM (UNPIVOT (SELECT transaction_id, entry_date, user_name, warehouse_id, warehouse_name, category, BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel, tick FROM stock_entries) ON BathMat, BathTowel, DoubleDuvetCover, DoubleSheets, HandTowel, SingleDuvetCover, pillowcase, singleSheets, FaceTowel INTO NAME sku_name VALUE cell)
WHERE regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(cell, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS BIGINT) END) IS NULL
