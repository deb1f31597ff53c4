SELECT * FROM price_detail_report
