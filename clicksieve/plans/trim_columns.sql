SELECT trim(COLUMNS(* EXCLUDE (file_date)), ' '), file_date FROM click_log
