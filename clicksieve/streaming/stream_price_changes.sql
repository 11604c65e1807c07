SELECT msg_partition, msg_offset, msg_time, item_id,
       lag(item_price) OVER (PARTITION BY item_id ORDER BY msg_time, msg_partition, msg_offset)
           AS old_price,
       item_price AS new_price
FROM topic_listings
WHERE good_item AND item_price IS NOT NULL
QUALIFY old_price <> new_price
