"""Tests for the subprime and prime tables, using manually computed expected values."""

import random
import statistics
from datetime import date

import pytest

from shelfcast import schemas
from shelfcast.operators.medians import (
    approximate_medians,
    approximate_quantiles,
    exact_medians,
)
from shelfcast.operators.narrowing import profile_column_ranges, downcast_columns
from shelfcast.operators.oil import oil_by_sales_day
from shelfcast.operators.prime import PrimeParameters, apply_prime, fit_prime
from shelfcast.operators.subprime import build_subprime
from shelfcast.queries.features import approx_positive_medians
from shelfcast.sources.tables import RetailData
from tests.support import row_multiset, make_df, load_table


def july(day: int) -> date:
    return date(2017, 7, day)


def make_retail_data(spark, **rows_by_dataset) -> RetailData:
    datasets = schemas.DATASETS.items()
    dfs = {
        name: make_df(spark, schema, rows_by_dataset.get(name, ()))
        for name, schema in datasets
    }
    return RetailData(**dfs)


def test_exact_medians_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (
            group,
            rng.choice((None, 0, -5, rng.randint(1, limit), rng.randint(1, limit))),
            weight,
        )
        for group in range(60)
        for limit in [rng.choice((3, 200_000, 2**31 - 1))]
        for weight in rng.choices((1, 1, 2, 5), k=rng.randint(1, 12))
    ]
    values_by_group = {}
    for group, value, weight in rows:
        if value and value > 0:
            values_by_group.setdefault(group, []).extend([value] * weight)
    medians = exact_medians(
        {"x": make_df(spark, "g int, x int, weight bigint", rows)}, ["g"]
    )
    assert dict(medians.collect()) == {
        g: statistics.median(v) for g, v in values_by_group.items()
    }


def test_medians_without_positive_values_are_null(spark):
    dfs_by_measure = {"x": make_df(spark, "x int", [(0,), (None,), (-1,)])}
    assert row_multiset(exact_medians(dfs_by_measure)) == row_multiset([(None,)])
    assert row_multiset(approximate_medians(dfs_by_measure)) == row_multiset(
        [("x", 0, None)]
    )


def test_approximate_medians_stay_within_rank_error_bound(spark, medium_dir):
    tables = {"onpromotion": "daily_sales", "transactions": "store_transactions"}
    rows = approx_positive_medians(spark, medium_dir).collect()
    assert {row.measure for row in rows} == set(tables)
    for measure, n, median in rows:
        values = load_table(medium_dir, tables[measure])[measure].to_numpy()
        values = values[values > 0]
        assert n == len(values)
        assert max((values < median).sum(), (values > median).sum()) <= 0.501 * n


def test_quantiles_stay_within_rank_error_bound_for_uneven_partition_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfcast.operators.medians._SKETCHES_PER_TASK", 4)
    # Each value equals its rank. The partition groups hold 4/9, 4/9 and 1/9 of the rows.
    df = spark.range(90_000, numPartitions=9)
    probabilities = [0.0, 0.1, 0.5, 0.95]
    result = approximate_quantiles(df, ["id"], probabilities, 0.01).first()
    assert result.n == 90_000
    assert result.quantiles == pytest.approx(
        [p * 90_000 for p in probabilities], abs=900
    )


def test_oil_prices_are_split_into_bands_and_gap_filled(spark):
    prices = {2: 71.5, 3: None, 4: 100.0, 6: 50.0, 7: 80.0}
    oil = make_df(
        spark, schemas.OIL, ((july(day), price) for day, price in prices.items())
    )
    sales = make_df(spark, "date date", ((july(day),) for day in (1, 2, 3, 5, 7, 7, 8)))
    low, high = (71.5 + 50) / 2, (100 + 80) / 2
    assert sorted(oil_by_sales_day(sales, oil).collect()) == [
        (july(1), 0, 71.5, high),
        (july(2), 0, 71.5, high),
        (july(3), 0, low, high),
        # The 6th has a price but no sales, so the 5th is backfilled from the 7th.
        (july(5), 0, low, 80.0),
        (july(7), 0, low, 80.0),
        (july(8), None, None, None),
    ]


def test_duplicate_holiday_and_transaction_keys_fan_out_rows_and_weight_the_median(
    spark,
):
    data = make_retail_data(
        spark,
        train=[
            (1, july(1), 1, "A", 1.0, 9),
            (2, july(2), 1, "A", 2.0, 1),
            (3, july(2), 2, "A", 3.0, 2),
            (4, july(3), 1, "A", 4.0, 0),
        ],
        transactions=[(july(1), 1, 10), (july(1), 1, 30), (july(2), 1, None)],
        holidays_events=[
            (july(1), "Holiday", "National", "Land", "Feast", True),
            (july(1),),
        ],
    )
    result_df = build_subprime(data).select(
        "sales", "onpromotion", "transactions", "holiday_type_transferred_holiday"
    )
    first_day_rows = [
        (1.0, 9.0, txns, transferred) for txns in (10.0, 30.0) for transferred in (0, 1)
    ]
    later_rows = [(2.0, 1.0, 20.0, 0), (3.0, 2.0, 0.0, 0), (4.0, 9.0, 0.0, 0)]
    assert row_multiset(result_df) == row_multiset(first_day_rows + later_rows)


_HOLIDAY_SALES_SCHEMA = (
    "date date, description string, sales double, "
    "ntl_holiday int, rgnl_holiday int, lcl_holiday int"
)

# With lambda = 1 the transform only shifts values, so effects stay in the original sales units.
_SHIFT_ONLY_LAMBDAS = {"sales": 1.0}


def test_fitted_holiday_effect_is_deviation_from_moving_average(spark):
    rows = [
        (july(1), None, 10.0, 0, 0, 0),
        (july(9), "Fair", 50.0, 0, 0, 1),
        (july(9), "Fair", 30.0, 0, 0, 0),
    ]
    prime, parameters = fit_prime(
        make_df(spark, _HOLIDAY_SALES_SCHEMA, rows), _SHIFT_ONLY_LAMBDAS
    )
    assert dict(parameters.effects.collect()) == {
        "Fair": pytest.approx(40 - (10 + 40) / 2)
    }
    assert sorted(row.hmv for row in prime.collect()) == pytest.approx([0, 0, 15])
    assert "description" not in prime.columns


def test_serving_prefers_stored_effects_and_requires_15_days_for_new_effects(spark):
    holiday_names = {3: "Stored", 14: "Too early", 15: "In time", 16: "Stored as null"}
    rows = [
        (july(d), holiday_names.get(d), 160.0 if d == 15 else 10.0, 1, 0, 0)
        for d in range(1, 17)
    ]
    stored_effects = make_df(
        spark, "description string, hmv double", [("Stored", 7.0), ("Stored as null",)]
    )
    prime = apply_prime(
        make_df(spark, _HOLIDAY_SALES_SCHEMA, rows),
        PrimeParameters(_SHIFT_ONLY_LAMBDAS, stored_effects),
    )
    effects = {row.date.day: row.hmv for row in prime.collect() if row.hmv != 0}
    assert effects == {3: 7.0, 14: None, 15: pytest.approx(160 - 20), 16: None}


def test_downcast_respects_lower_and_upper_type_bounds(spark):
    df = make_df(
        spark,
        "a bigint, b int, c bigint, d bigint, e int, f double, g double, h string",
        [
            (-128, 0, -129, 0, None, 0.5, -1e39, "x"),
            (126, 127, 0, 32768, None, None, 0.0, "y"),
        ],
    )
    downcast_df = downcast_columns(df, profile_column_ranges(df))
    expected_types = [
        "tinyint",
        "smallint",
        "smallint",
        "bigint",
        "int",
        "float",
        "double",
        "string",
    ]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_types
    assert row_multiset(downcast_df) == row_multiset(df)
