SELECT lot_id, avail_date,
       CASE WHEN bool_and(basis = 'snapshot') THEN 'cleared'
            WHEN bool_and(basis = 'updated') THEN 'new'
            ELSE 'unchanged' END AS alert_change
FROM soldout_rows
WHERE basis IN ('snapshot', 'updated') AND avail_date >= '2025-03-10'
GROUP BY ALL
