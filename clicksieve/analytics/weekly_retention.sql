WITH weeks AS (
    SELECT visitor_id, date_trunc('week', event_timestamp)::DATE AS week_start,
           date_trunc('week', min(event_timestamp) OVER (PARTITION BY visitor_id))::DATE
               AS cohort_week
    FROM file_clicks
    WHERE good_visitor AND event_timestamp IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT visitor_id) AS members FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT visitor_id) AS visitors, count(DISTINCT visitor_id) / members AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_start, members
