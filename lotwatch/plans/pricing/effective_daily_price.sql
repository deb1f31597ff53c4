WITH winners AS (
    SELECT * FROM on_sale JOIN current_prices USING (schedule_id)
    QUALIFY row_number() OVER (
        PARTITION BY lot_id, avail_date ORDER BY start_ts DESC, schedule_id DESC) = 1
),
standing AS (
    SELECT *, unnest((SELECT list(avail_date) FROM horizon)) AS avail_date FROM base_prices
)
SELECT lot_id, avail_date AS price_date, schedule_id, base_price,
       coalesce(current_price, base_price) AS price
FROM winners FULL JOIN standing USING (lot_id, avail_date)
