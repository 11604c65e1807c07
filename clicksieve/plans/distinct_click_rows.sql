SELECT DISTINCT * EXCLUDE (file_date) FROM click_log
