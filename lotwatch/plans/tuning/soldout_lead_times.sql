SELECT lot_id, count(*) AS n_full_dates, avg(lead) AS mean_lead_days,
       max(lead)::INT AS max_lead_days, count(*) FILTER (lead > 10) AS n_beyond_horizon
FROM (
    SELECT lot_id, avail_date - min(changed_at)::DATE AS lead
    FROM usable_readings JOIN owners USING (schedule_id)
    WHERE is_full AND avail_date < '2025-03-10'
    GROUP BY lot_id, avail_date
)
GROUP BY lot_id
