"""Column expressions for the half-month calendar."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.batches import HISTORY, PAYLOAD_FIELDS, Biweek
from shelfcast.config import FIRST_BIWEEK_END_DAY, FIRST_LIVE_DAY

PERIOD_COLUMNS = ("year", "biweek")


def is_live(day: Column) -> Column:
    return day >= F.lit(FIRST_LIVE_DAY)


def _in_first_half(day: Column) -> Column:
    return F.dayofmonth(day) <= FIRST_BIWEEK_END_DAY


def biweek_number(day: Column) -> Column:
    return 2 * F.month(day) - _in_first_half(day).cast("int")


def period_columns(day: Column) -> dict[str, Column]:
    """Return a date's ``year`` and ``biweek`` expressions for ``withColumns``."""
    return {"year": F.year(day), "biweek": biweek_number(day)}


def is_in_biweeks(biweeks: Iterable[Biweek]) -> Column:
    """Check whether ``year`` and ``biweek`` match any given biweek. Supports partition pruning."""
    period_keys = [100 * biweek.year + biweek.number for biweek in biweeks]
    return (100 * F.col("year") + F.col("biweek")).isin(period_keys)


def biweek_start(day: Column) -> Column:
    month = F.trunc(day, "month")
    return F.when(_in_first_half(day), month).otherwise(
        F.date_add(month, FIRST_BIWEEK_END_DAY)
    )


def biweek_end(day: Column) -> Column:
    first_half_end = F.date_add(F.trunc(day, "month"), FIRST_BIWEEK_END_DAY - 1)
    return F.when(_in_first_half(day), first_half_end).otherwise(F.last_day(day))


def days_into_biweek(day: Column) -> Column:
    return F.dayofmonth(day) - F.when(_in_first_half(day), 1).otherwise(
        FIRST_BIWEEK_END_DAY + 1
    )


def biweek_length(day: Column) -> Column:
    return F.datediff(biweek_end(day), biweek_start(day)) + 1


def biweek_start_from_period(year: Column, biweek: Column) -> Column:
    month = F.shiftright(biweek + 1, 1)
    return F.make_date(
        year, month, F.when(biweek % 2 == 1, 1).otherwise(FIRST_BIWEEK_END_DAY + 1)
    )


def biweek_label(day: Column) -> Column:
    """Build the ``<year>-BW-<n>`` label used in queues, logs and the model registry."""
    return F.concat(
        F.year(day).cast("string"), F.lit("-BW-"), biweek_number(day).cast("string")
    )


def parse_biweek_label(label: Column) -> tuple[Column, Column]:
    """Extract the year and number from a biweek label. Both are null for the historical batch."""
    year, number = (
        F.regexp_extract(label, r"\A([0-9]+)-BW-([0-9]+)\z", group) for group in (1, 2)
    )
    return year.try_cast("int"), number.try_cast("int")


def batch_label(day: Column) -> Column:
    """Return the label of the batch (biweekly or historical) that contains ``day``."""
    return F.when(is_live(day), biweek_label(day)).otherwise(HISTORY.label)


def batch_end(day: Column) -> Column:
    """Return the last calendar day of the batch that contains ``day``."""
    return F.when(is_live(day), biweek_end(day)).otherwise(
        F.date_sub(F.lit(FIRST_LIVE_DAY), 1)
    )


def job_payload(day: Column) -> Column:
    """Build the JSON payload for a job triggered by an upload for ``day``. Values are strings."""
    values = (day, F.year(day), biweek_number(day), biweek_start(day), biweek_end(day))
    fields = (
        value.cast("string").alias(name) for name, value in zip(PAYLOAD_FIELDS, values)
    )
    return F.to_json(F.struct(*fields))


def date_parts(day: Column) -> dict[str, Column]:
    """Return month, day of month and day of week (Monday is 0) for ``withColumns``."""
    return {
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_week": F.weekday(day),
    }


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none for an empty range."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
