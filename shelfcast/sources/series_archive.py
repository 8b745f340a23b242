"""Import an archive with one file per series into a single long-format table.

An archive has ``family/<code>.parquet``, ``store/store_<number>.parquet``, and ``families.json``,
which maps each code to its family name. File names are percent-encoded where a file system requires
it, including a leading underscore or dot.
"""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.config import SERIES_FEATURES
from shelfcast.errors import InvalidArchiveError
from shelfcast.functions.values import store_number
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import KEY_COLUMNS, SERIES_ID
from shelfcast.runtime import materialize, create_small_df
from shelfcast.sources.files import Location

FAMILY_MAPPING = "families.json"
# An empty family name gives a file name with a leading dot, which is percent-encoded.
_FILE_PATTERN = "{*.,%2E}parquet"
ARCHIVE_SCHEMA = schemas.schema(
    schemas.schema(date=schemas.DATE), schemas.double_schema(SERIES_FEATURES)
)


def import_series(archive: Location) -> DataFrame:
    """Read all archived rows and add the series id derived from each file name.

    Files with other extensions are ignored. A missing mapping, a file name that matches no series
    or an unreadable file raises an error, so no series is silently dropped.
    """
    spark = archive.spark
    paths = [
        path for kind in KEY_COLUMNS for path in archive.glob(f"{kind}/{_FILE_PATTERN}")
    ]
    files = materialize(_resolve_series_ids(archive, paths))
    invalid_files = files.filter(
        F.col("series_key").isNull() | F.col("file").rlike("/[_.]")
    )
    if invalid_row := invalid_files.first():
        raise InvalidArchiveError(
            f"{archive / invalid_row.file} is not the name of a series"
        )

    df = create_small_df(spark, [], schemas.schema(ARCHIVE_SCHEMA, file=schemas.STRING))
    if paths:
        folders = sorted({(archive / path.partition("/")[0]).path for path in paths})
        options = {"pathGlobFilter": _FILE_PATTERN, "ignoreCorruptFiles": False}
        try:
            # Schema merging forces the executors to read every file's footer, even for empty files.
            raw_df = spark.read.options(mergeSchema=True, **options).parquet(*folders)
        except (PySparkException, Py4JJavaError) as error:
            raise InvalidArchiveError(f"{archive} holds an unreadable file") from error
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        value_cols = (
            F.col(field.name).cast(field.dataType) for field in ARCHIVE_SCHEMA
        )
        df = raw_df.select(decoded_path.alias("file"), *value_cols)
    series_df = lookup_join(df, files, ["file"])
    return series_df.select(
        *SERIES_ID, "store_nbr", "object_key", *ARCHIVE_SCHEMA.names
    )


def _resolve_series_ids(archive: Location, paths: list[str]) -> DataFrame:
    """Map each ``file`` to its series id. ``series_key`` is null if the name matches no series."""
    spark, str_type = archive.spark, schemas.STRING
    mapping = (archive / FAMILY_MAPPING).read_json().items()
    families = ({"code": code, "family": family} for code, family in mapping)
    families = create_small_df(
        spark, families, schemas.schema(code=str_type, family=str_type)
    )
    files = ({"file": path, "object_key": unquote(path)} for path in paths)
    files = create_small_df(
        spark, files, schemas.schema(file=str_type, object_key=str_type)
    )

    kind = F.substring_index("object_key", "/", 1)
    code = F.regexp_extract("object_key", r"(?s)/(.*)\.parquet\z", 1)
    store_nbr = F.when(kind == "store", store_number(F.col("code")))
    key = F.when(kind == "family", F.col("family")).otherwise(store_nbr.cast("string"))
    joined_df = files.withColumn("code", code).join(families, "code", "left")
    return joined_df.withColumns(
        {"series_kind": kind, "series_key": key, "store_nbr": store_nbr}
    )
