from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.config import FIRST_LIVE_DAY, REGRESSORS
from shelfcast.models import seasonal
from shelfcast.queries import series as queries
from shelfcast.queries.series_sql import FAMILY_SERIES, STORE_SERIES
from tests.brute_force import rmse, predict_seasonal
from tests.support import make_df, run_sql

SERIES_SCHEMA = (
    "series_kind string, series_key string, date date, sales double, "
    "hmv double, exists_promotion double, exists_transaction double"
)
KEY_COLUMNS = ["series_kind", "series_key"]


def simulate_series(rng, n, theta=-0.6, seasonal_theta=-0.8, betas=(2.0, -1.0, 0.5)):
    regressors = rng.random((n, len(betas)))
    noise = rng.normal(0, 0.3, n)
    level = rng.normal(9, 1, n)
    for t in range(8, n):
        ma_term = theta * noise[t - 1] + seasonal_theta * (
            noise[t - 7] + theta * noise[t - 8]
        )
        level[t] = level[t - 1] + level[t - 7] - level[t - 8] + noise[t] + ma_term
    return level + regressors @ betas, regressors


def make_series_rows(key, sales, regressors, start_date=date(2017, 1, 1)):
    return [
        ("family", key, start_date + timedelta(days=t), y, *x)
        for t, (y, x) in enumerate(zip(sales.tolist(), regressors.tolist()))
    ]


def series_by_sql(data_dir) -> pd.DataFrame:
    pdfs = []
    for kind, sql in (("family", FAMILY_SERIES), ("store", STORE_SERIES)):
        pdf = run_sql(sql, data_dir).to_pandas()
        pdfs.append(pdf.assign(series_kind=kind, series_key=pdf.iloc[:, 0].astype(str)))
    return pd.concat(pdfs).sort_values("date")


def test_edge_case_series_are_fitted_or_flagged(spark):
    sales, regressors = simulate_series(np.random.default_rng(1), 30)
    weekly_pattern = np.resize([1.0, 0, 0, 0, 0, 0, 0], 30)
    rows_with_nulls = make_series_rows("gappy", sales[:22], regressors[:22])
    rows_with_nulls[3], rows_with_nulls[21] = (
        *rows_with_nulls[3][:4],
        None,
        0.0,
        0.0,
    ), (*rows_with_nulls[21][:3], None, 0.0, 0.0, 0.0)
    rows = [
        *rows_with_nulls,
        *make_series_rows("enough", sales[:21], regressors[:21]),
        *make_series_rows("constant regressor", sales, regressors * [1, 1e-10, 1]),
        *make_series_rows("twin regressors", sales, regressors[:, [0, 0, 1]]),
        *make_series_rows(
            "weekly regressor",
            sales,
            np.column_stack([weekly_pattern, regressors[:, 1:]]),
        ),
        *make_series_rows("perfect", 3.3 + weekly_pattern, 0 * regressors),
    ]
    model_rows = seasonal.fit_models(
        make_df(spark, SERIES_SCHEMA, reversed(rows))
    ).collect()
    models = {row.series_key: row for row in model_rows}

    unfitted = models["gappy"]
    assert (unfitted.status, unfitted.n_rows, unfitted.last_date) == (
        "too_short",
        20,
        date(2017, 1, 22),
    )
    assert unfitted.regressors is None and unfitted.theta is None
    assert models["enough"].status == "fitted"
    assert models["constant regressor"].regressors == "hmv,exists_transaction"
    assert models["constant regressor"].beta_exists_promotion is None
    collinear_fit = models["twin regressors"]
    assert collinear_fit.beta_hmv == pytest.approx(collinear_fit.beta_exists_promotion)
    assert models["weekly regressor"].beta_hmv == pytest.approx(0, abs=1e-9)
    perfect_fit = models["perfect"]
    assert (perfect_fit.regressors, perfect_fit.sigma2, perfect_fit.loglik) == (
        "",
        0,
        None,
    )


def test_saved_model_predictions_and_forecasts_match_reference_implementation(
    spark, folder
):
    sales, regressors = simulate_series(np.random.default_rng(2), 76)
    regressors[:60, 1], regressors[70, 0] = 1.0, 0.0
    rows = make_series_rows("a", sales, regressors)
    rows[70] = (*rows[70][:3], None, None, *rows[70][5:])
    series = make_df(
        spark,
        SERIES_SCHEMA,
        rows + make_series_rows("short", sales[:9], regressors[:9], rows[55][2]),
    )
    is_train = F.col("date") < rows[60][2]
    folder.write_parquet(seasonal.fit_models(series.where(is_train)))
    models = folder.read_parquet(seasonal.MODEL_SCHEMA)

    model = seasonal.filter_fitted(models).first()
    betas = [model[name] or 0 for name in seasonal.BETAS]
    thetas = (model.theta, model.seasonal_theta)
    expected = predict_seasonal(sales, regressors, 60, model.intercept, betas, *thetas)
    in_sample = (
        seasonal.predict_in_sample(series.where(is_train), models)
        .orderBy("date")
        .toPandas()
    )
    forecasts = (
        seasonal.forecast(series.where(~is_train), models).orderBy("date").toPandas()
    )
    assert [*in_sample.predicted_mean[8:], *forecasts.predicted_mean] == pytest.approx(
        expected
    )
    assert [*in_sample.predicted_mean[:8]] == [0, *sales[:7]]
    assert [*forecasts.step] == [*range(1, 17)]
    assert seasonal.forecast(series.limit(0), models).count() == 0
    assert seasonal.predict_in_sample(series.limit(0), models).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_replay_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for key, group in (
        series_by_sql(data_dir).dropna(subset="sales").groupby(KEY_COLUMNS)
    ):
        n_train = (group.date < FIRST_LIVE_DAY).sum()
        if n_train >= 8:
            regressors = group[list(REGRESSORS)].fillna(0).to_numpy()
            predictions = predict_seasonal(
                group.sales, regressors, n_train, 0, [0.9, 0.5, 0.1], -0.8, -0.7
            )
            for day, value in zip(group.date[8:], predictions):
                expected[
                    *key, day, "fitted" if day < FIRST_LIVE_DAY else "forecast"
                ] = value
    rows = queries.series_stored_model_replay(spark, data_dir).collect()
    assert {row[:4]: row.predicted_mean for row in rows} == pytest.approx(
        expected, abs=1e-8
    )


def test_holdout_forecasts_beat_seasonal_naive_baseline(spark, medium_dir):
    forecasts = queries.series_forecast(spark, medium_dir).orderBy("date").toPandas()
    series = series_by_sql(medium_dir)
    history = (
        series[series.date < FIRST_LIVE_DAY].dropna(subset="sales").groupby(KEY_COLUMNS)
    )
    errors, naive_errors = [], []
    for key, group in forecasts.groupby(KEY_COLUMNS):
        last_week = history.get_group(key).sales[-7:]
        errors.append(rmse(group.sales - group.predicted_mean))
        naive_errors.append(rmse(group.sales - np.resize(last_week, len(group))))
    assert (forecasts.date.min(), forecasts.date.max()) == (
        date(2017, 7, 1),
        date(2017, 7, 15),
    )
    assert np.isfinite(forecasts.predicted_mean).all()
    assert np.median(errors) < np.median(naive_errors)


def test_backtest_refits_on_earlier_rows_only(spark, small_dir):
    backtest = (
        queries.series_backtest(spark, small_dir)
        .toPandas()
        .set_index(["biweek", *KEY_COLUMNS])
    )
    forecasts = queries.series_forecast(spark, small_dir).toPandas()
    for key, group in forecasts.groupby(KEY_COLUMNS):
        assert backtest.rmse[13, *key] == pytest.approx(
            rmse(group.sales - group.predicted_mean)
        )
    complete_rows = series_by_sql(small_dir).dropna(subset=["sales", *REGRESSORS])
    train_counts = (
        complete_rows[complete_rows.date < date(2017, 8, 1)].groupby(KEY_COLUMNS).size()
    )
    assert backtest.n_train[15].to_dict().items() <= train_counts.to_dict().items()
    assert backtest.rmse.median() < backtest.naive_rmse.median()
