-- Cleaning tours defined more than once.
SELECT cleaning_id, count(*) AS rows, count(DISTINCT room_name_common_area_name) AS rooms,
       count(DISTINCT listing_id) AS listings, min(seq) AS chosen_seq
FROM cleaning_tours WHERE cleaning_id IS NOT NULL GROUP BY cleaning_id HAVING count(*) > 1
