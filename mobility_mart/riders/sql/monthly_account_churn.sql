WITH months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month_start FROM calendar_days),
lives AS (
    SELECT opened_on, coalesce(closed_on, DATE 'infinity') AS closed_on
    FROM rider_accounts
    WHERE opened_on <= coalesce(closed_on, opened_on)
)
SELECT month_start, count(*) FILTER (opened_on < month_start) AS n_open,
       count(*) FILTER (opened_on >= month_start) AS n_opened,
       count(*) FILTER (closed_on <= last_day(month_start)) AS n_closed,
       avg((closed_on <= last_day(month_start))::INTEGER) FILTER (opened_on < month_start)
           AS churn_rate
FROM months LEFT JOIN lives ON opened_on <= last_day(month_start) AND closed_on >= month_start
GROUP BY month_start
