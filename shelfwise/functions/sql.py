"""SQL functions for users who work in Spark SQL.

``register_sql_functions(spark)`` defines session functions that mirror the
library's column expressions, so that SQL users compute the same fines and
eras as the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Fine at 5.00 a day from the due date to the return date, or to as_of while
# the loan is out; 0.00 when not late or when the due date is NULL.
CALCULATE_FINE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_fine(
    due_date DATE, return_date DATE, as_of DATE, rate DECIMAL(6,2))
RETURNS DECIMAL(12,2)
RETURN CAST(CAST(coalesce(greatest(datediff(coalesce(return_date, as_of), due_date), 0), 0)
                 AS DECIMAL(10,0)) * rate AS DECIMAL(12,2))
"""

# Era of a publication date: Classic before 2000, Standard 2000 to 2010, else Modern.
BOOK_ERA_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION book_era(publication_year DATE)
RETURNS STRING
RETURN CASE WHEN year(publication_year) < 2000 THEN 'Classic'
            WHEN year(publication_year) BETWEEN 2000 AND 2010 THEN 'Standard'
            ELSE 'Modern' END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``calculate_fine(due, returned, as_of, rate)`` and ``book_era(date)``
    as temporary SQL functions of this session."""
    spark.sql(CALCULATE_FINE_SQL)
    spark.sql(BOOK_ERA_SQL)
