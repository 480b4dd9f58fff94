-- Picking rows that close a session and await formatting.
SELECT seq, cleaning_id, log_id FROM picking_details
WHERE selected_sku = 'END' AND is_formatted = false AND is_processing = false
