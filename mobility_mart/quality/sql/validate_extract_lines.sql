WITH checked AS (
    SELECT *,
           CASE file_name
               WHEN 'riders.csv' THEN CASE
                   WHEN fields[5] NOT NULL AND as_date(fields[5]) IS NULL THEN 'birthday_date'
                   WHEN fields[6] NOT NULL AND as_date(fields[6]) IS NULL THEN 'account_start_date'
                   WHEN fields[7] NOT NULL AND as_date(fields[7]) IS NULL THEN 'account_end_date'
                   WHEN fields[8] NOT NULL AND as_boolean(fields[8]) IS NULL THEN 'is_member' END
               WHEN 'payments.csv' THEN CASE
                   WHEN fields[2] NOT NULL AND as_date(fields[2]) IS NULL THEN 'payment_date'
                   WHEN fields[3] NOT NULL AND as_money(fields[3]) IS NULL THEN 'payment_amount' END
               WHEN 'stations.csv' THEN CASE
                   WHEN fields[3] NOT NULL AND as_float(fields[3]) IS NULL THEN 'station_lat'
                   WHEN fields[4] NOT NULL AND as_float(fields[4]) IS NULL THEN 'station_long' END
               WHEN 'trips.csv' THEN CASE
                   WHEN fields[3] NOT NULL AND as_timestamp(fields[3]) IS NULL THEN 'started_at'
                   WHEN fields[4] NOT NULL AND as_timestamp(fields[4]) IS NULL THEN 'ended_at' END
           END AS unreadable
    FROM line_fields
),
sorted_out AS (
    SELECT *, CASE WHEN width IS NULL THEN 'unknown_file'
                   WHEN is_blank THEN 'blank'
                   WHEN len(fields) < width THEN 'too_few_fields'
                   WHEN len(fields) > width THEN 'too_many_fields'
                   WHEN fields[1] IS NULL THEN 'missing_id'
                   WHEN unreadable IS NOT NULL THEN 'unreadable_value' END AS reason
    FROM checked
)
SELECT line_id, file_name, line_text, reason,
       CASE WHEN reason = 'unreadable_value' THEN unreadable END AS bad_column
FROM sorted_out
WHERE reason IS NOT NULL
