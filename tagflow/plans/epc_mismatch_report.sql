-- Inventory rows whose epc differs from the tag id.
SELECT rfid_id, epc, status FROM tag_inventory WHERE epc IS NOT NULL AND epc <> rfid_id
