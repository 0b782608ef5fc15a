SELECT * EXCLUDE (plates_affected, plates) FROM rates_report
