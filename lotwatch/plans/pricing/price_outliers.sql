WITH medians AS (
    SELECT lot_id, median(new_price::DECIMAL(18, 3)) AS middle
    FROM edits JOIN owners USING (schedule_id)
    WHERE new_price > 0 GROUP BY lot_id HAVING count(*) >= 5
)
SELECT schedule_id, last_modified, new_price, lot_id, middle::DOUBLE AS median_price,
       CASE WHEN new_price <= 0 THEN 'not_positive'
            WHEN new_price > 3 * middle THEN 'too_high'
            WHEN 3 * new_price < middle THEN 'too_low' END AS reason
FROM edits JOIN owners USING (schedule_id) LEFT JOIN medians USING (lot_id)
WHERE reason IS NOT NULL
