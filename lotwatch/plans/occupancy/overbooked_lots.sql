SELECT lot_id, count(*) AS n_days, count(*) FILTER (excess > 0) AS n_overbooked_days,
       (sum(excess) FILTER (excess > 0))::BIGINT AS total_excess, max(excess) AS worst_excess,
       first(avail_date ORDER BY excess DESC, avail_date) AS worst_date
FROM (SELECT *, booked::BIGINT - capacity AS excess FROM lot_days)
WHERE capacity >= 0 AND booked IS NOT NULL
GROUP BY lot_id HAVING worst_excess > 0
