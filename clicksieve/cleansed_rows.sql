-- Cleansed clicks and listings of the files and the topics. Times are UTC without a zone.
WITH
click_messages AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
           f[1] AS id, f[2] AS event_timestamp, f[3] AS device_type, f[4] AS session_id,
           f[5] AS visitor_id, f[6] AS item_id, f[7] AS redirection_source, len(f) AS field_count
    FROM (SELECT *, string_split(decode(msg_value), ',') AS f FROM click_topic)
),
item_messages AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
           f[1] AS item_id, f[2] AS item_price, f[3] AS product_type, f[4] AS department_name
    FROM (SELECT *, string_split(decode(msg_value), ',') AS f FROM item_topic)
),
all_clicks AS (
    SELECT *,
           coalesce(id <> '' AND id NOT LIKE '%NULL%', false) AS good_id,
           coalesce(session_id <> '' AND session_id NOT LIKE '%NULL%', false) AS good_session,
           coalesce(visitor_id <> '' AND visitor_id NOT LIKE '%NULL%', false) AS good_visitor,
           coalesce(item_id <> '' AND item_id NOT LIKE '%NULL%', false) AS good_item
    FROM (
        SELECT upper(trim(id, ' ')) AS id,
               CASE WHEN regexp_full_match(trim(event_timestamp, ' '),
                                           '\d\d/\d\d/\d{4} ([01]?\d|2[0-3]):\d\d')
                     AND event_timestamp NOT LIKE '%/0000 %'
                    THEN try_strptime(trim(event_timestamp, ' '), '%m/%d/%Y %H:%M')
               END AS event_timestamp,
               lower(upper(trim(device_type, ' '))) AS device_type,
               upper(trim(session_id, ' ')) AS session_id,
               upper(trim(visitor_id, ' ')) AS visitor_id,
               upper(trim(item_id, ' ')) AS item_id,
               lower(upper(trim(redirection_source, ' '))) AS redirection_source,
               trim(event_timestamp, ' ') AS time_text,
               CASE WHEN regexp_full_match(trim(id, ' '), '\d{1,18}')
                    THEN try_cast(id AS BIGINT)
               END AS click_number,
               file_date, msg_partition, msg_offset, msg_time, field_count
        FROM (SELECT * FROM click_log UNION ALL BY NAME SELECT * FROM click_messages)
    )
),
all_listings AS (
    SELECT *, coalesce(item_id <> '' AND item_id NOT LIKE '%NULL%', false) AS good_item
    FROM (
        SELECT upper(trim(item_id, ' ')) AS item_id,
               CASE WHEN regexp_full_match(trim(item_price, ' '),
                                           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(item_price AS FLOAT))
                    THEN try_cast(item_price AS FLOAT)
               END AS item_price,
               upper(trim(product_type, ' ')) AS product_type,
               lower(upper(trim(department_name, ' '))) AS department_name,
               file_date, msg_partition, msg_offset, msg_time
        FROM (SELECT * FROM item_catalog UNION ALL BY NAME SELECT * FROM item_messages)
    )
),
file_clicks AS (SELECT * FROM all_clicks WHERE file_date IS NOT NULL),
topic_clicks AS (SELECT * FROM all_clicks WHERE file_date IS NULL),
file_listings AS (SELECT * FROM all_listings WHERE file_date IS NOT NULL AND good_item),
topic_listings AS (SELECT * FROM all_listings WHERE file_date IS NULL),
first_clicks AS (
    SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source
    FROM file_clicks
    WHERE good_session AND good_item
    QUALIFY row_number() OVER (
        PARTITION BY session_id, item_id
        ORDER BY click_number, id, event_timestamp, device_type, visitor_id, redirection_source
    ) = 1
),
daily_listings AS (
    SELECT item_id, item_price, product_type, department_name, file_date
    FROM file_listings
    QUALIFY row_number() OVER (
        PARTITION BY item_id, file_date ORDER BY item_price, product_type, department_name
    ) = 1
),
first_listings AS (
    SELECT * EXCLUDE (file_date)
    FROM daily_listings
    QUALIFY file_date = min(file_date) OVER (PARTITION BY item_id)
),
production AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM prod_clicks
),
staging AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
           coalesce(regexp_matches(id, '^$|NULL|null'), true) AS bad_id,
           coalesce(regexp_matches(session_id, '^$|NULL|null'), true) AS bad_session,
           coalesce(regexp_matches(visitor_id, '^$|NULL|null'), true) AS bad_visitor
    FROM staged_clicks
)
