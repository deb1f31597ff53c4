SELECT * FROM soldout_detail_report
