WITH firsts AS (
    SELECT * FROM soldout_days day ANTI JOIN soldout_days other
      ON other.lot_id = day.lot_id AND other.avail_date = day.avail_date - 1
),
lasts AS (
    SELECT * FROM soldout_days day ANTI JOIN soldout_days other
      ON other.lot_id = day.lot_id AND other.avail_date = day.avail_date + 1
)
SELECT lot_id, location_id, firsts.avail_date AS first_date, min(lasts.avail_date) AS last_date,
       (last_date - first_date + 1)::INT AS n_days
FROM firsts JOIN lasts USING (lot_id, location_id)
WHERE lasts.avail_date >= firsts.avail_date
GROUP BY lot_id, location_id, first_date
