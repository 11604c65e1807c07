SELECT * EXCLUDE (file_date),
       coalesce(regexp_matches(session_id, '^$|NULL|null')
                OR regexp_matches(item_id, '^$|NULL|null'), true) AS null_flag,
       coalesce(session_id IN ('', 'NULL', 'null')
                OR item_id IN ('', 'NULL', 'null'), true) AS whole_value_flag
FROM click_log
