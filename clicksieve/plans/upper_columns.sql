SELECT upper(COLUMNS(* EXCLUDE (file_date))), file_date FROM click_log
