"""Ad hoc SQL queries over temporary views."""

from pyspark.sql import DataFrame, SparkSession

# Spark SQL over the views fact_payments and calendar_days. Payments are pre-aggregated to one row
# per day, so the join, the fiscal calendar unpivot and the running total are all cheap.
FISCAL_SPEND_SQL = """
WITH daily AS (
    SELECT payment_date, count(*) AS n_payments, sum(payment_amount) AS spend
    FROM fact_payments
    GROUP BY payment_date
),
monthly AS (
    SELECT fiscal_calendar, fiscal_year, fiscal_month,
           sum(n_payments) AS n_payments, coalesce(sum(spend), 0) AS spend
    FROM (SELECT * FROM daily JOIN calendar_days ON payment_date = CalendarDate)
    UNPIVOT ((fiscal_year, fiscal_month) FOR fiscal_calendar IN (
        (FiscalYearOctToSep, FiscalMonthOctToSep) AS OctToSep,
        (FiscalYearJulToJun, FiscalMonthJulToJun) AS JulToJun
    ))
    GROUP BY fiscal_calendar, fiscal_year, fiscal_month
)
SELECT fiscal_calendar, fiscal_year, fiscal_month, n_payments,
       CAST(spend AS DECIMAL(22, 2)) AS spend,
       CAST(sum(spend) OVER year_so_far AS DECIMAL(22, 2)) AS spend_to_date
FROM monthly
WINDOW year_so_far AS (PARTITION BY fiscal_calendar, fiscal_year ORDER BY fiscal_month)
"""


def run_query(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as session temporary views and return the query's lazy result."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
