SELECT dataset, msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing,
       lag(msg_time) OVER by_offset AS time_before, msg_time AS time_after
FROM (
    SELECT 'click' AS dataset, msg_partition, msg_offset, msg_time FROM click_messages
    UNION ALL
    SELECT 'item', msg_partition, msg_offset, msg_time FROM item_messages
)
WINDOW by_offset AS (PARTITION BY dataset, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
