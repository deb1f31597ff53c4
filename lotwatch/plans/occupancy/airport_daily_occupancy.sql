SELECT near_id, iata, avail_date, count(*) AS n_lots,
       count(*) FILTER (booked >= 0.9 * capacity) AS n_full_lots,
       sum(capacity)::BIGINT AS capacity, sum(occupied)::BIGINT AS occupied,
       100 * sum(occupied) / sum(capacity) AS utilization
FROM counted_days JOIN lot_airports USING (lot_id)
GROUP BY ALL
