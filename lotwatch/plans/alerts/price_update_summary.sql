SELECT * FROM price_summary_report
