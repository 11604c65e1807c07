WITH passing AS (
    SELECT load_date
    FROM staging
    GROUP BY load_date
    HAVING NOT bool_or(bad_id OR bad_session OR bad_visitor)
       AND count(*) = count(DISTINCT (session_id, item_id))
)
SELECT * EXCLUDE (load_date, bad_id, bad_session, bad_visitor)
FROM staging
WHERE load_date = (SELECT max(load_date) FROM passing)
UNION ALL
SELECT * FROM production WHERE NOT EXISTS (SELECT 1 FROM passing)
