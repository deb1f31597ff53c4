SELECT *, TIMESTAMP '2025-03-09 15:00:00' AS from_ts, TIMESTAMP '2025-03-10 06:00:00' AS to_ts
FROM price_detail_report
