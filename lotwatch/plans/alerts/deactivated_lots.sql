SELECT * EXCLUDE (cause) FROM deactivation_report
