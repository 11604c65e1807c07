WITH before AS (
    UNPIVOT (SELECT count(*) AS source_rows, count(COLUMNS(* EXCLUDE (file_date))) FROM click_log)
    ON COLUMNS(* EXCLUDE (source_rows)) INTO NAME column_name VALUE source_filled
),
after AS (
    UNPIVOT (SELECT count(*) AS sink_rows, count(COLUMNS(*)) FROM first_clicks)
    ON COLUMNS(* EXCLUDE (sink_rows)) INTO NAME column_name VALUE sink_filled
)
SELECT column_name, source_rows, sink_rows, source_filled, sink_filled,
       source_rows = sink_rows AND source_filled = sink_filled AS agrees
FROM before JOIN after USING (column_name)
