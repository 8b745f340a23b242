"""Column expression helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through an expensive column expression.

    Spark would otherwise push the filter below the projection and recompute the expression for
    each reference. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def row_weight(df: DataFrame) -> Column:
    """Return the ``weight`` column if present, otherwise a constant weight of 1."""
    return F.col("weight") if "weight" in df.columns else F.lit(1)


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def family_code(family: Column) -> Column:
    """Replace spaces and slashes in the family name with underscores."""
    return F.translate(family, " /", "__")


def store_code(store_nbr: Column) -> Column:
    """Format a store number as a code, zero-padded to at least two digits, e.g. ``store_07``."""
    return F.format_string("store_%02d", store_nbr)


def store_number(code: Column) -> Column:
    """Extract the number from a store code, or return null if the code is invalid."""
    return F.regexp_extract(code, r"\Astore_(-?[0-9]+)\z", 1).try_cast("bigint")
