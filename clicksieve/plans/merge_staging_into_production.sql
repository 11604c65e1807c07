SELECT *
FROM (
    SELECT *, NULL::DATE AS load_date FROM production
    UNION ALL
    SELECT * EXCLUDE (bad_id, bad_session, bad_visitor)
    FROM staging
    WHERE NOT (bad_id OR bad_session OR bad_visitor)
)
QUALIFY row_number() OVER (
    PARTITION BY session_id, item_id
    ORDER BY event_timestamp DESC NULLS LAST, load_date DESC NULLS LAST, id, device_type,
             visitor_id, redirection_source, item_price, product_type, department_name
) = 1
