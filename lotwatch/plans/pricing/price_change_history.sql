WITH changes AS (
    SELECT schedule_id, last_modified AS valid_from, max(new_price) AS price,
           lag(price) OVER (PARTITION BY schedule_id ORDER BY valid_from) AS old_price
    FROM edits GROUP BY schedule_id, valid_from
    QUALIFY price IS DISTINCT FROM old_price
)
SELECT schedule_id, valid_from,
       lead(valid_from) OVER (PARTITION BY schedule_id ORDER BY valid_from) AS valid_to,
       old_price, price AS new_price,
       if(old_price > 0, 100 * (price - old_price)::DOUBLE / old_price, NULL) AS change_pct
FROM changes
