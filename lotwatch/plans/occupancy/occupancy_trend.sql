SELECT day.lot_id, day.avail_date, day.utilization,
       avg(past.utilization) FILTER (past.avail_date > day.avail_date - 7) AS mean_7d,
       (count(*) FILTER (past.avail_date > day.avail_date - 7))::INT AS n_days_7d,
       max(past.utilization) FILTER (past.avail_date = day.avail_date - 7) AS utilization_week_ago
FROM counted_days day JOIN counted_days past
  ON past.lot_id = day.lot_id AND past.avail_date BETWEEN day.avail_date - 7 AND day.avail_date
GROUP BY ALL
