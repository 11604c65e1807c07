SELECT item_id, id, event_timestamp, device_type, session_id, visitor_id, redirection_source,
       item_price, product_type, department_name
FROM first_clicks FULL JOIN first_listings USING (item_id)
