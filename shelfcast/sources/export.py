"""Populate the landing folders, ``raw/daily/YYYY/MM/DD/<dataset>.csv``, from a sales export.

An object key is either a single file or, since a day can be too large for one task, a folder of
part files that each have a header.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.config import DAILY_DATASETS, DAILY_FOLDER, FIRST_LIVE_DAY
from shelfcast.functions.calendar import explode_date_range
from shelfcast.functions.object_keys import daily_key
from shelfcast.runtime import materialize, map_concurrently, create_small_df
from shelfcast.sources.files import Location, TemporaryFolder
from shelfcast.sources.landing import key_of_file
from shelfcast.sources.raw_csv import read_csv, write_csv
from shelfcast.sources.tables import RetailData

WRITTEN = "written"
PLACEHOLDER = "placeholder"
NO_SALES = "no_sales"


def _build_export_plan(data: RetailData, first_day: date) -> DataFrame:
    """Return ``(date, dataset, status)`` for each day from ``first_day`` to the last sales date."""
    day = F.col("date")
    dataset = F.col("dataset")
    present = F.col("present")
    dates = (
        getattr(data, name)
        .filter(day >= F.lit(first_day))
        .select(day, F.lit(name).alias("dataset"))
        for name in DAILY_DATASETS
    )
    daily = (
        reduce(DataFrame.union, dates)
        .groupBy(day)
        .agg(F.collect_set(dataset).alias("present"))
    )
    calendar = data.train.agg(F.max(day).alias("last")).select(
        explode_date_range(F.lit(first_day), F.col("last")).alias("date")
    )
    dataset_status = F.when(F.array_contains(present, dataset), WRITTEN).otherwise(
        PLACEHOLDER
    )
    status = F.when(F.array_contains(present, "train"), dataset_status).otherwise(
        NO_SALES
    )
    return (
        calendar.join(daily, "date", "left")
        .withColumn("dataset", F.explode(F.lit(list(DAILY_DATASETS))))
        .select(day, dataset, status.alias("status"))
    )


def _format_plain_decimal(value: Column) -> Column:
    """Format a double as a plain decimal string, since uploads may not use scientific notation."""
    text = F.abs(value).cast("string")
    digits = F.replace(F.substring_index(text, "E", 1), F.lit("."))
    int_len = F.substring_index(text, "E", -1).try_cast("int") + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), digits)
    large = F.format_string(
        "%s.%s0", F.rpad(digits, int_len, "0"), F.substr(digits, int_len + 1)
    )
    expanded = F.concat_ws(
        "", F.when(value < 0, "-"), F.when(int_len > 0, large).otherwise(small)
    )
    return F.when(text.contains("E"), expanded).otherwise(value.cast("string"))


def _format_upload_columns(schema: StructType, single_lines: bool) -> dict[str, Column]:
    """Return expressions for the columns whose upload format differs from Spark's CSV output."""

    def cols_of(dtype) -> list[str]:
        return [field.name for field in schema if field.dataType == dtype]

    columns = {
        name: _format_plain_decimal(F.col(name)) for name in cols_of(schemas.DOUBLE)
    }
    columns |= {
        name: F.initcap(F.col(name).cast("string")) for name in cols_of(schemas.BOOLEAN)
    }
    if single_lines and (string_cols := cols_of(schemas.STRING)):
        columns["date"] = F.when(
            ~F.concat_ws("", *string_cols).rlike(r"[\r\n]"), F.col("date")
        )
        columns |= {name: F.translate(name, "\r\n", "  ") for name in string_cols}
    return columns


def _write_dataset(
    data: RetailData, dataset: str, plan: DataFrame, root: Location, single_lines: bool
) -> DataFrame:
    """Write all days of a dataset in one job and return the object key of every row read back."""
    schema = schemas.DATASETS[dataset]
    # One row per calendar day, so it is small enough to broadcast.
    dataset_plan = plan.filter(F.col("dataset") == dataset)
    df = (
        getattr(data, dataset)
        .join(
            F.broadcast(dataset_plan.filter(F.col("status") == WRITTEN)),
            "date",
            "left_semi",
        )
        .select(schema.names)
        .unionByName(
            dataset_plan.filter(F.col("status") == PLACEHOLDER).select("date"), True
        )
    )
    df = df.withColumns(
        {**_format_upload_columns(schema, single_lines), "day": F.col("date")}
    )

    staging = TemporaryFolder.inside(root, "_export")
    write_csv(df.hint("rebalance", "day"), staging, "day")

    def publish_partition(partition_dir: str) -> None:
        date_path = partition_dir.removeprefix("day=").replace("-", "/")
        target = root / f"{DAILY_FOLDER}/{date_path}/{dataset}.csv"
        if target.exists():
            write_csv(read_csv(staging / partition_dir, df.drop("day").schema), target)
        else:
            (staging / partition_dir).publish_as(target)

    published = map_concurrently(publish_partition, staging.glob("day=*"))
    staging.remove()
    if not published:
        return create_small_df(
            root.spark, [], schemas.schema(object_key=schemas.STRING)
        )
    written_df = read_csv(root / f"{DAILY_FOLDER}/*/*/*/{dataset}.csv", schema)
    return written_df.select(key_of_file(F.col("_metadata.file_path")))


def export_days(
    data: RetailData,
    root: Location,
    first_day: date = FIRST_LIVE_DAY,
    single_lines: bool = False,
) -> DataFrame:
    """Write an export to the landing folders and return each object key's status and row count.

    An auxiliary dataset with no rows for a day gets a date-only placeholder row, so the day still
    counts as delivered. A day without sales is an error, reported as ``no_sales``, and gets no
    files.

    Uploads cannot contain multiline strings. With ``single_lines``, such a row is written on one
    line with a null date, so readers reject it instead of parsing its fragments as separate rows.
    """
    plan = materialize(_build_export_plan(data, first_day))
    write = partial(
        _write_dataset, data, plan=plan, root=root, single_lines=single_lines
    )
    key_dfs = map_concurrently(write, DAILY_DATASETS)
    row_counts = reduce(DataFrame.union, key_dfs).groupBy("object_key").count()
    plan_with_keys = plan.withColumn(
        "object_key", daily_key(F.col("date"), F.col("dataset"))
    )
    return plan_with_keys.join(row_counts, "object_key", "left").select(
        "date",
        "dataset",
        "object_key",
        "status",
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )
