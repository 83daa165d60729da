SELECT 'ride_time_by_weekday' AS report, DayOfWeek::VARCHAR AS group_key,
       trips_avg_time_min AS value
FROM ride_time_by_weekday
UNION ALL
SELECT 'ride_time_by_hour', start_hour::VARCHAR, Avg_time_spent FROM ride_time_by_hour
UNION ALL
SELECT 'top_start_stations', start_station_id, trip_duration_hour FROM top_start_stations
UNION ALL
SELECT 'ride_time_by_age', rider_age::VARCHAR, trip_duration_hour FROM ride_time_by_age
UNION ALL
SELECT 'ride_time_by_membership', relation_type, share_pct FROM ride_time_by_membership
UNION ALL
SELECT 'spend_by_month', MonthOfYear::VARCHAR, payment_amount FROM spend_by_month
UNION ALL
SELECT 'spend_by_quarter', QuarterOfYear::VARCHAR, payment_amount FROM spend_by_quarter
UNION ALL
SELECT 'spend_by_year', CalendarYear::VARCHAR, payment_amount FROM spend_by_year
UNION ALL
SELECT 'spend_by_signup_age', age_at_account_start::VARCHAR, payment_amount FROM spend_by_signup_age
UNION ALL
SELECT 'rider_month_unit_cost', concat_ws('|', rider_id, year, month), money_per_minute
FROM rider_month_unit_cost
