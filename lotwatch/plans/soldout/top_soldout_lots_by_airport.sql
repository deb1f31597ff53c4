WITH lots AS (
    SELECT lot_id, count(location_id) AS n_soldout_days, count(*) AS n_days
    FROM lot_days LEFT JOIN soldout_days USING (lot_id, avail_date)
    GROUP BY lot_id HAVING n_soldout_days > 0
)
SELECT near_id, iata,
       (row_number() OVER (PARTITION BY near_id ORDER BY n_soldout_days DESC, lot_id))::INT
           AS lot_rank,
       lot_id, n_soldout_days, n_days
FROM lots JOIN lot_airports USING (lot_id)
QUALIFY lot_rank <= 10
