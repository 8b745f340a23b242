"""Medians of positive counts, used to impute invalid counts, and other quantiles."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import row_weight

# A positive 32-bit count is ranked by its upper 15 bits and then by its lower 16 bits.
_BLOCK_BITS = 16

_SKETCHES_PER_TASK = 1000


def positive_counts(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the positive values of several columns into ``(*by, measure, value, weight)``.

    ``tables`` maps each measure to the DataFrame containing that column. Weights come from its
    ``weight`` column if present and default to 1.
    """
    measure_dfs = (
        df.filter(F.col(measure) > 0).select(
            *by,
            F.lit(measure).alias("measure"),
            F.col(measure).alias("value"),
            row_weight(df).alias("weight"),
        )
        for measure, df in tables.items()
    )
    return reduce(DataFrame.unionByName, measure_dfs)


def exact_medians(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``median_<measure>`` per group over each integer measure's positive values.

    Rows are aggregated into a histogram before the shuffle. The middle ranks are then located by
    block and by value within the block, so no task sorts more than 65,536 entries of a group.
    """
    group_cols = [*by, "measure"]
    histogram_df = (
        positive_counts(tables, by)
        .groupBy(*group_cols, "value")
        .agg(F.sum("weight").alias("weight"))
        # A nullable join key would add a null filter to one side and cause a second scan.
        .withColumn("block", F.coalesce(F.shiftright("value", _BLOCK_BITS), F.lit(0)))
    )
    group_window = Window.partitionBy(*group_cols)
    blocks_df = (
        histogram_df.groupBy(*group_cols, "block")
        .agg(F.sum("weight").alias("size"))
        .select(
            *group_cols,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*group_cols, "block").orderBy("value")
    cumulative_weight = F.col("running")
    weight = F.col("weight")
    total = F.col("total")
    median_values_df = (
        histogram_df.join(blocks_df, [*group_cols, "block"]).withColumn(
            "running", F.col("before") + F.sum("weight").over(block_window)
        )
        # Keep the one or two values whose cumulative weight range includes the midpoint.
        .filter(
            (2 * (cumulative_weight - weight) <= total)
            & (2 * cumulative_weight >= total)
        )
    )
    return median_values_df.groupBy(*by).agg(
        *(
            F.avg(F.when(F.col("measure") == name, F.col("value"))).alias(
                f"median_{name}"
            )
            for name in tables
        )
    )


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``(measure, n, quantiles)`` over non-null values, omitting all-null measures.

    To avoid merging every partition's sketch in one task, each group of partitions is summarized
    as evenly spaced quantile points. The final quantiles are computed from those points, weighted
    by group size. Sketching and point spacing each contribute less than half of ``rank_error``.
    """
    n_points = round(2 / rank_error)
    accuracy = round(4 / rank_error)
    grid = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("size"),
            F.percentile_approx(F.col(name).cast("double"), grid, accuracy).alias(
                "points"
            ),
        )
        for name in measures
    )
    return (
        df.withColumn("origin", F.floor(F.spark_partition_id() / _SKETCHES_PER_TASK))
        .groupBy("origin")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("measure", "size", F.posexplode("points").alias("index", "point"))
        .groupBy("measure")
        .agg(
            F.sum(F.when(F.col("index") == 0, F.col("size"))).alias("n"),
            F.percentile("point", list(probabilities), F.col("size")).alias(
                "quantiles"
            ),
        )
    )


def approximate_medians(
    tables: Mapping[str, DataFrame], rank_error: float = 0.001
) -> DataFrame:
    """Return ``(measure, n, approx_median)`` over each measure's positive values."""
    median_dfs = (
        approximate_quantiles(
            df.filter(F.col(measure) > 0), [measure], [0.5], rank_error
        ).agg(
            F.lit(measure).alias("measure"),
            F.coalesce(F.max("n"), F.lit(0)).alias("n"),
            F.max(F.get("quantiles", 0)).alias("approx_median"),
        )
        for measure, df in tables.items()
    )
    return reduce(DataFrame.unionByName, median_dfs)
