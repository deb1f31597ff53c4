SELECT * FROM soldout_summary_report
