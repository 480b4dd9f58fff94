-- Inventory rows and tags per warehouse and status.
SELECT wh_name, status, count(*) AS rows, count(DISTINCT rfid_id) AS tags FROM tag_inventory GROUP BY ALL
