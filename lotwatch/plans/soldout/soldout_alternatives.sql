WITH roomy AS (
    SELECT lot_id AS alt_lot_id, avail_date, near_id, capacity::BIGINT - booked AS free_spaces
    FROM lot_days JOIN pairs USING (lot_id) JOIN lot_airports USING (lot_id)
    ANTI JOIN soldout_days USING (lot_id, avail_date)
    WHERE lower(lot_status) = 'active' AND lower(location_status) = 'active' AND free_spaces > 0
)
SELECT lot_id, avail_date, near_id,
       (row_number() OVER (
           PARTITION BY lot_id, avail_date, near_id ORDER BY free_spaces DESC, alt_lot_id
       ))::INT AS alt_rank,
       alt_lot_id, free_spaces
FROM soldout_days JOIN horizon USING (avail_date) JOIN lot_airports USING (lot_id)
JOIN roomy USING (avail_date, near_id)
QUALIFY alt_rank <= 3
