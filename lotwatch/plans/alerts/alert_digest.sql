WITH sections(section, title, subject) AS (
    VALUES (1, 'Deactivated Lots Report', 'deactivated lots'),
           (2, 'Pricing Updates Summary', 'Price Updates'),
           (3, 'Soldout Lots 10 day Summary', 'soldout lots')
),
entries AS (
    SELECT 1 AS section, lot_id AS item_id, * FROM deactivation_report
    UNION ALL BY NAME
    SELECT 2 AS section, lot_id AS item_id, * FROM price_summary_report
    UNION ALL BY NAME
    SELECT 3 AS section, location_id AS item_id, * FROM soldout_summary_report
)
SELECT section, title, item_id, count(item_id) OVER (PARTITION BY section) AS n_rows,
       iata, airport, location_id, lot_id, listing, status, deactivated_at, soldout_dates,
       if(item_id IS NULL, 'There are no ' || subject || ' since 2025-03-09 15:00:00', NULL)
           AS message
FROM sections LEFT JOIN entries USING (section)
