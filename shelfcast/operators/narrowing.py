"""Downcast numeric columns to the narrowest types that fit their value ranges."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

UNCHANGED = "unchanged"

# Value range of each target type, narrowest first. A tinyint must stay below 127.
_INTEGER_RANGES = {"tinyint": (-128, 126), "smallint": (-32768, 32767)}
_FLOAT_MAX = float(np.finfo(np.float32).max)
_FRACTION_RANGES = {"float": (-_FLOAT_MAX, _FLOAT_MAX)}


class ColumnRange(NamedTuple):
    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def _build_column_range(
    name: str, data_type: DataType, low: float | None, high: float | None
) -> ColumnRange:
    if low is None:
        return ColumnRange(name, None, None, UNCHANGED)
    ranges = (
        _INTEGER_RANGES if isinstance(data_type, IntegralType) else _FRACTION_RANGES
    )
    candidates = (
        dtype
        for dtype, (type_min, type_max) in ranges.items()
        if type_min <= low and high <= type_max
    )
    return ColumnRange(name, float(low), float(high), next(candidates, UNCHANGED))


def profile_column_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the range and narrowest type of each integer and double column in a single pass."""
    fields = [f for f in df.schema if isinstance(f.dataType, IntegralType | DoubleType)]
    if not fields:
        return []
    ranges = df.agg(*(F.array(F.min(f.name), F.max(f.name)) for f in fields)).first()
    return [
        _build_column_range(field.name, field.dataType, *bounds)
        for field, bounds in zip(fields, ranges)
    ]


def downcast_columns(df: DataFrame, profiles: list[ColumnRange]) -> DataFrame:
    to_cast = (profile for profile in profiles if profile.narrow_type != UNCHANGED)
    return df.withColumns(
        {
            profile.column_name: F.col(profile.column_name).cast(profile.narrow_type)
            for profile in to_cast
        }
    )
