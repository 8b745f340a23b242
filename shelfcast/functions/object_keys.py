"""Build and parse object storage keys. Non-matching keys return null instead of raising."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.batches import HISTORY
from shelfcast.config import DAILY_DATASETS, DAILY_FOLDER, MARKER_FILE, STAGE_FOLDERS
from shelfcast.functions.calendar import biweek_number, biweek_start_from_period

_DATASET_PATTERN = "|".join(DAILY_DATASETS)
_STAGE_PATTERN = "|".join(map(re.escape, STAGE_FOLDERS.values()))
_BIWEEK_PATTERN = r"biweekly/([0-9]{4})/BW-([1-9]|1[0-9]|2[0-4])"

_DAILY_FILE_PATTERN = (
    rf"\A{DAILY_FOLDER}/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/(?:{_DATASET_PATTERN})\.csv\z"
)
_DAY_FOLDER_PATTERN = (
    rf"\A{DAILY_FOLDER}/0*+([0-9]{{1,4}}/0*+[0-9]{{1,2}}/0*+[0-9]{{1,2}})/"
)
_MARKER_PATTERN = (
    rf"\A({_STAGE_PATTERN})/(?:{HISTORY.folder}|{_BIWEEK_PATTERN})/{MARKER_FILE}\z"
)
_DAY_STARTS = len(f"{DAILY_FOLDER}/") + 1
_DAY_LENGTH = len("YYYY/MM/DD")


def daily_prefix(day: Column) -> Column:
    """Build the ``raw/daily/YYYY/MM/DD/`` prefix for a date."""
    date_path = F.translate(day.cast("string"), "-", "/")
    return F.concat(F.lit(f"{DAILY_FOLDER}/"), date_path, F.lit("/"))


def daily_key(day: Column, dataset: Column) -> Column:
    return F.concat(daily_prefix(day), dataset, F.lit(".csv"))


def biweek_prefix(day: Column) -> Column:
    """Build the ``<year>/BW-<n>/`` prefix for a date's biweek within a stage."""
    return F.format_string("%d/BW-%d/", F.year(day), biweek_number(day))


def daily_file_date(key: Column) -> Column:
    """Extract the date from a key that exactly matches one of the four daily file paths."""
    date_str = F.replace(
        F.substring(key, _DAY_STARTS, _DAY_LENGTH), F.lit("/"), F.lit("-")
    )
    return F.when(key.rlike(_DAILY_FILE_PATTERN), date_str.try_cast("date"))


def daily_file_dataset(key: Column) -> Column:
    """Extract the dataset name from a key with a non-null :func:`daily_file_date`."""
    return F.substring_index(F.substring_index(key, "/", -1), ".", 1)


def upload_date(key: Column) -> Column:
    """Extract the date from any key under a daily folder, ignoring zero padding and file name."""
    date_str = F.replace(
        F.regexp_extract(key, _DAY_FOLDER_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    # Casting to date requires a 4-7 digit year and a 1-2 digit month and day.
    return F.concat(F.lit("000"), F.regexp_replace(date_str, "-0+", "-")).try_cast(
        "date"
    )


def is_marker(key: Column) -> Column:
    return key.endswith(MARKER_FILE) & key.rlike(_MARKER_PATTERN)


def marker_biweek_start(key: Column, stage: str) -> Column:
    """Return the biweek start date if the key is a completion marker for ``stage``."""
    fields = marker_fields(key)
    return F.when(
        fields["stage"] == stage,
        biweek_start_from_period(fields["year"], fields["biweek"]),
    )


def marker_fields(key: Column) -> dict[str, Column]:
    """Parse a marker key into ``stage``, ``batch``, ``year`` and ``biweek``.

    Year and biweek are null for the historical batch.
    """
    folder, year, number = (
        F.regexp_extract(key, _MARKER_PATTERN, group) for group in (1, 2, 3)
    )
    stage_map = F.map_from_arrays(
        F.lit(list(STAGE_FOLDERS.values())), F.lit(list(STAGE_FOLDERS))
    )
    return {
        "stage": F.try_element_at(stage_map, folder),
        "batch": F.when(year == "", HISTORY.label).otherwise(
            F.concat(year, F.lit("-BW-"), number)
        ),
        "year": year.try_cast("int"),
        "biweek": number.try_cast("int"),
    }
