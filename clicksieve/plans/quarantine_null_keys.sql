SELECT *, true AS null_flag
FROM click_log
WHERE session_id IS NULL OR regexp_matches(session_id, '^$|NULL|null')
   OR item_id IS NULL OR regexp_matches(item_id, '^$|NULL|null')
