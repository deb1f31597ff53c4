WITH trials AS (
    SELECT threshold::INT AS threshold, unnest(['optimistic', 'pessimistic']) AS booked_rule
    FROM range(70, 101, 5) AS thresholds(threshold)
),
days AS (
    SELECT lot_id, capacity, unnest(['optimistic', 'pessimistic']) AS rule,
           unnest([min_booked, max_booked]) AS booked
    FROM envelopes WHERE basis = 'snapshot' AND avail_date >= '2025-03-10' AND capacity <> 1
)
SELECT threshold, booked_rule, count(lot_id) AS n_lot_days, count(DISTINCT lot_id) AS n_lots
FROM trials LEFT JOIN days
  ON rule = booked_rule AND booked > 0 AND 100 * booked::BIGINT >= threshold * capacity::BIGINT
GROUP BY ALL
