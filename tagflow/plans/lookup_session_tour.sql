-- Every picking row with at most one tour: the lowest-seq row of its exact cleaning_id.
SELECT d.seq, d.cleaning_id, t.seq IS NOT NULL AS found, t.seq AS tour_seq, t.listing_id,
       t.room_name_common_area_name AS warehouse_name
FROM picking_details d LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cleaning_id ORDER BY seq) AS rn
   FROM cleaning_tours WHERE cleaning_id IS NOT NULL) WHERE rn = 1) t ON d.cleaning_id = t.cleaning_id
