WITH slots AS (
    SELECT lot_id, lead_days, schedule_id, avail_date, end_time,
           last(booked ORDER BY changed_at, update_id) AS final,
           last(booked ORDER BY changed_at, update_id)
               FILTER (changed_at::DATE <= avail_date - lead_days) AS at_lead
    FROM (SELECT *, unnest([1, 3, 7, 10, 14, 21]) AS lead_days FROM availability_updates)
    JOIN owners USING (schedule_id)
    WHERE avail_date < '2025-03-10' AND end_time <> '23:59:00' AND booked >= 0
    GROUP BY ALL
)
SELECT lot_id, lead_days, count(*) AS n_slots, coalesce(sum(at_lead), 0)::BIGINT AS booked_at_lead,
       sum(final)::BIGINT AS booked_final, booked_at_lead / nullif(booked_final, 0) AS pace
FROM slots GROUP BY lot_id, lead_days
