WITH years AS (SELECT DISTINCT date_trunc('year', day) AS new_year FROM all_facts),
days AS (
    SELECT unnest(range(new_year, new_year + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE AS d FROM years
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS dateInt,
       d AS CalendarDate,
       year(d)::INTEGER AS CalendarYear,
       monthname(d) AS CalendarMonth,
       month(d)::INTEGER AS MonthOfYear,
       dayname(d) AS CalendarDay,
       (isodow(d) % 7 + 1)::INTEGER AS DayOfWeek,
       isodow(d)::INTEGER AS DayOfWeekStartMonday,
       if(dayname(d) IN ('Saturday', 'Sunday'), 'N', 'Y') AS IsWeekDay,
       day(d)::INTEGER AS DayOfMonth,
       if(day(d + 1) = 1, 'Y', 'N') AS IsLastDayOfMonth,
       strftime(d, '%j')::INTEGER AS DayOfYear,
       strftime(d, '%V')::INTEGER AS WeekOfYearIso,
       quarter(d)::INTEGER AS QuarterOfYear,
       year(d + INTERVAL 3 MONTH)::INTEGER AS FiscalYearOctToSep,
       month(d + INTERVAL 3 MONTH)::INTEGER AS FiscalMonthOctToSep,
       year(d + INTERVAL 6 MONTH)::INTEGER AS FiscalYearJulToJun,
       month(d + INTERVAL 6 MONTH)::INTEGER AS FiscalMonthJulToJun
FROM days
