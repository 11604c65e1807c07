WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM staging
),
counts AS (
    SELECT load_date, count(item_id) AS staged_rows,
           count(*) FILTER (bad_id) AS bad_ids,
           count(*) FILTER (bad_session) AS bad_sessions,
           count(*) FILTER (bad_visitor) AS bad_visitors,
           count(*) FILTER (bad_id OR bad_session OR bad_visitor) AS bad_rows,
           count(item_id) - count(DISTINCT (session_id, item_id)) FILTER (item_id IS NOT NULL)
               AS surplus_rows
    FROM calendar LEFT JOIN staging USING (load_date)
    GROUP BY load_date
)
SELECT *, staged_rows > 0 AND bad_rows = 0 AND surplus_rows = 0 AS passed FROM counts
