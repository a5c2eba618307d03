"""Filters and summary statistics for the student roster."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tillworks.schemas import MALE, STUDENT_SCHEMA
from tillworks.sources.archive import read_archived


def read_roster(spark: SparkSession, source: str) -> DataFrame:
    """Read the student roster from an archive using its declared schema."""
    return read_archived(spark, source, "students", STUDENT_SCHEMA)


def select_students(
    spark: SparkSession, source: str, *conditions: Column | str
) -> DataFrame:
    """Return students matching all `conditions`, given as SQL strings or Column expressions."""
    return reduce(DataFrame.where, conditions, read_roster(spark, source))


def male_students_over(spark: SparkSession, source: str, age: int = 19) -> DataFrame:
    """Return male students older than `age`."""
    return select_students(spark, source, col("age") > age, col("gender") == MALE)


def male_student_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the age and name of each male student."""
    return select_students(spark, source, col("gender") == MALE).select("age", "name")


def adult_students(spark: SparkSession, source: str, age: int = 18) -> DataFrame:
    """Return students aged `age` or older, leaving the roster registered as the `student` view."""
    read_roster(spark, source).createOrReplaceTempView("student")
    return spark.sql(
        "SELECT name, gender, age FROM student WHERE age >= :age", {"age": age}
    )


def student_age_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum, minimum and average age in a single row, ignoring nulls."""
    return read_roster(spark, source).agg(
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
        avg("age").alias("avg_age"),
    )
