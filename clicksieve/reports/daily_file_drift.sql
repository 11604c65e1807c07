WITH compared AS (
    SELECT d.file_date, c.file_date AS row_date, lower(trim(c.redirection_source, ' ')) AS source
    FROM (SELECT DISTINCT file_date FROM click_log) d
    JOIN click_log c ON c.file_date BETWEEN d.file_date - 7 AND d.file_date
),
totals AS (
    SELECT file_date, count(*) FILTER (row_date = file_date) AS raw_rows,
           count(*) FILTER (row_date < file_date) AS baseline_rows,
           count(DISTINCT row_date) - 1 AS baseline_files
    FROM compared
    GROUP BY file_date
),
sources AS (
    SELECT file_date, count(*) FILTER (row_date = file_date) AS today,
           count(*) FILTER (row_date < file_date) AS earlier
    FROM compared
    GROUP BY file_date, source
)
SELECT file_date, raw_rows, baseline_rows,
       raw_rows * baseline_files / nullif(baseline_rows, 0) AS volume_ratio,
       sum(abs(today / raw_rows - earlier / nullif(baseline_rows, 0))) / 2 AS source_shift
FROM totals JOIN sources USING (file_date)
GROUP BY file_date, raw_rows, baseline_rows, baseline_files
