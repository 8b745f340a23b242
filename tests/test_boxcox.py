from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.boxcox import boxcox, inverse_boxcox
from shelfcast.queries.scaling import boxcox_fit, boxcox_refit_by_biweek
from tests.brute_force import best_lambda
from tests.support import make_df, load_table, write_tables


@pytest.mark.parametrize("lmbda", [-0.7, 0.0, 1e-12, 0.15, 2.0])
def test_inverse_boxcox_restores_value_plus_offset(spark, lmbda):
    df = make_df(spark, "x double", zip([None, -5.0, -0.01, 0.0, 3.5, 1e5]))
    restored = dict(
        df.select("x", inverse_boxcox(boxcox(F.col("x"), lmbda), lmbda)).collect()
    )
    assert [restored.pop(invalid_value) for invalid_value in (None, -5.0, -0.01)] == [
        None
    ] * 3
    assert restored == pytest.approx({0.0: 0.01, 3.5: 3.51, 1e5: 100000.01}, rel=1e-9)


def test_inverse_boxcox_returns_null_for_out_of_range_values(spark):
    cases = ((-2.0, 0.5), (-3.0, 0.5), (2.5, -0.5), (1.0, None))
    row = (
        spark.range(1)
        .select(*(inverse_boxcox(F.lit(y), lmbda) for y, lmbda in cases))
        .first()
    )
    assert set(row) == {None}


def test_fitted_lambdas_match_brute_force(spark, medium_dir):
    rows = boxcox_fit(spark, medium_dir).collect()
    assert sorted(row.measure for row in rows) == [
        "onpromotion",
        "sales",
        "transactions",
    ]
    for row in rows:
        table_name = (
            "store_transactions" if row.measure == "transactions" else "daily_sales"
        )
        values = load_table(medium_dir, table_name)[row.measure].to_numpy()
        assert row.n == (values > 0).sum()
        assert row.lmbda == pytest.approx(best_lambda(values), abs=1e-5)


def test_refit_uses_expanding_window(spark, awkward_dir):
    sales = load_table(awkward_dir, "daily_sales").to_pandas()
    rows = boxcox_refit_by_biweek(spark, awkward_dir).orderBy("through_date").collect()
    live_batches = [f"2017-BW-{number}" for number in (13, 14, 15, 16, 24)]
    assert [row.batch for row in rows] == ["historical", *live_batches, "2018-BW-1"]
    for row in rows:
        values = sales.sales[sales.date <= row.through_date].to_numpy()
        assert row.n_values == (values > 0).sum()
        assert row.lmbda == pytest.approx(best_lambda(values), abs=1e-5)


def test_refit_includes_batches_without_positive_sales(spark, tmp_path):
    sales = [(1, date(2017, 6, 1), 1, "A", 0.0), (2, date(2017, 7, 20), 1, "A", 2.0)]
    result_df = boxcox_refit_by_biweek(spark, write_tables(tmp_path, daily_sales=sales))
    assert sorted(result_df.collect()) == [
        ("2017-BW-14", date(2017, 7, 31), 1, None),
        ("historical", date(2017, 6, 30), 0, None),
    ]
