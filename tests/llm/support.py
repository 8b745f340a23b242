"""Helpers for building synthetic corpora and querying the corpus tables with DuckDB."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.tables import SCHEMAS
from tests.support import make_df

# Names the operators use for intermediate or output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *"row row_key size count score shard slot kept draw block number name epoch part".split(),
    *"spans removed secrets path candidates verdict lang_pred label text_hash chat group".split(),
    "a.b c",
)

SYLLABLES = {
    "xa": "ta ke mi so ru na ko shi".split(),
    "xb": "brö sch ung eit ach gen lich pf".split(),
    "xc": "до ми ра ско ень ов ать при".split(),
}


def random_words(rng: random.Random, n_words: int, language: str = "xa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "xa") -> str:
    return " ".join(random_words(rng, n_words, language))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` with all colliding columns added."""
    return with_colliding_columns(make_df(spark, schema, rows)).repartition(3)


def assert_extra_columns_preserved(rows: list, replaced: tuple[str, ...] = ()) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(folder: Path, **tables) -> str:
    """Write all corpus tables with the colliding columns added. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, schema)
        for column in COLLIDING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
