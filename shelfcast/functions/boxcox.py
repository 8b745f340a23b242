"""The Box-Cox transform and its inverse. Both return null for out-of-domain values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import BOXCOX_OFFSET


def boxcox(value: Column, lmbda: float | None) -> Column:
    """Compute ``(x^lambda - 1) / lambda`` for ``x = value + 0.01``, or ``ln x`` if lambda is 0.

    Returns a null column if lambda is ``None``, meaning the measure could not be fitted.
    """
    if lmbda is None:
        return F.lit(None).cast("double")
    log_value = F.log(value + BOXCOX_OFFSET)
    # expm1 avoids precision loss when the fitted lambda is close to 0.
    return log_value if lmbda == 0 else F.expm1(log_value * lmbda) / lmbda


def inverse_boxcox(value: Column, lmbda: float | None) -> Column:
    """Invert the Box-Cox transform. The 0.01 offset is not subtracted."""
    if lmbda is None:
        return F.lit(None).cast("double")
    return F.exp(value if lmbda == 0 else F.log1p(value * lmbda) / lmbda)
