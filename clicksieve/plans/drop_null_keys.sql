SELECT *
FROM click_log
WHERE NOT regexp_matches(session_id, '^$|NULL|null') AND NOT regexp_matches(item_id, '^$|NULL|null')
