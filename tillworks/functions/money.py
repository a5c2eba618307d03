"""Monetary expressions. Amounts are decimals, so totals are exact in any summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillworks.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast the amount to the `TOTAL` type."""
    return coalesce(amount, lit(0)).cast(TOTAL.simpleString())


def round_to_tenths(amount: Column | str) -> Column:
    """Round to one decimal place, with ties away from zero. Nulls are preserved."""
    return F.round(amount, 1).cast("decimal(28,1)")
