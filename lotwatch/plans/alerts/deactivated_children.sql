SELECT * EXCLUDE (cause) FROM deactivation_report WHERE cause = 'lot'
