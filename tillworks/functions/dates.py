"""Date helpers for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, substring_index

from tillworks.functions.fields import DATETIME_LENGTH, PARSE_PATTERNS
from tillworks.schemas import DATETIME

DATE_FUNCTION = "datetime_to_date"


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def to_year_month(column: str) -> Column:
    """Format a date or timestamp column as yyyy-MM."""
    return substring_index(to_calendar_date(column).cast("string"), "-", 2)


def register_date_function(spark: SparkSession, name: str = DATE_FUNCTION) -> None:
    """Register a SQL UDF `name(text)` that truncates '2014-02-22 00:00:00' to '2014-02-22'.

    The UDF returns null unless the string starts with a valid timestamp. It is defined in SQL, so
    Spark inlines it into the calling query and no Python worker is involved.
    """
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(moment STRING) RETURNS STRING
        RETURN CASE WHEN moment RLIKE r'{PARSE_PATTERNS[DATETIME]}' THEN
            string(date(try_cast(left(moment, {DATETIME_LENGTH}) AS TIMESTAMP_NTZ)))
        END
        """)
