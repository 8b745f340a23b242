"""Parallel fitting, in-sample prediction and forecasting, with one model table row per series.

Spark shuffles the daily means by series, and each task processes one series at a time. A series
has one row per day, so group size does not depend on the number of underlying sales records.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfcast import schemas
from shelfcast.batches import Biweek
from shelfcast.config import FIRST_LIVE_DAY, REGRESSORS
from shelfcast.functions.calendar import is_live
from shelfcast.models import seasonal_math
from shelfcast.models.seasonal_math import SEASON, WARM_UP, Coefficients, State
from shelfcast.operators.series import CONSTANT_TOLERANCE, SERIES_ID
from shelfcast.runtime import target_parallelism
from shelfcast.schemas import DATE, DOUBLE, INT, LONG, STRING

MIN_ROWS = 3 * SEASON
FITTED, TOO_SHORT = "fitted", "too_short"
BETAS = tuple(f"beta_{name}" for name in REGRESSORS)

# Model specification recorded in the job log.
SPECIFICATION = {
    "exog_features": list(REGRESSORS),
    "order": [0, 1, 1],
    "seasonal_order": [0, 1, 1, SEASON],
    "trend": "c",
    "likelihood": "conditional",
}

FIT_SCHEMA = schemas.schema(
    n_rows=LONG,
    status=STRING,
    regressors=STRING,
    likelihood=STRING,
    **dict.fromkeys(
        ("intercept", *BETAS, "theta", "seasonal_theta", "sigma2", "loglik"), DOUBLE
    ),
)
_STORED_FIT_SCHEMA = schemas.schema(
    FIT_SCHEMA,
    last_date=DATE,
    last_levels=ArrayType(DOUBLE),
    last_errors=ArrayType(DOUBLE),
)
MODEL_SCHEMA = schemas.schema(schemas.SERIES_ID, _STORED_FIT_SCHEMA)

_PREDICTION_SCHEMA = schemas.schema(
    date=DATE, step=INT, sales=DOUBLE, predicted_mean=DOUBLE
)
_BACKTEST_SCHEMA = schemas.schema(
    schemas.PERIOD, n_train=LONG, sales=DOUBLE, predicted_mean=DOUBLE, naive=DOUBLE
)
_SERIES_COLUMNS = ("date", "sales", *REGRESSORS)


class _Series:
    """A single time series as NumPy arrays sorted by date, with nulls represented as NaN."""

    def __init__(self, dates: np.ndarray, sales: np.ndarray, regressors: np.ndarray):
        self.dates = dates
        self.sales = sales
        self.regressors = regressors

    @classmethod
    def from_arrow(cls, table: pa.Table):
        dates, sales, *regressors = (table[name].to_numpy() for name in _SERIES_COLUMNS)
        return cls(dates, sales, np.column_stack(regressors))[np.argsort(dates)]

    def __len__(self) -> int:
        return len(self.dates)

    def __getitem__(self, index):
        return type(self)(self.dates[index], self.sales[index], self.regressors[index])

    def complete(self):
        """Return the rows with no missing sales or regressors."""
        return self[~np.isnan(self.sales) & ~np.isnan(self.regressors).any(axis=1)]

    def filled(self):
        return type(self)(self.dates, self.sales, np.nan_to_num(self.regressors))

    def with_predictions(self, predicted: np.ndarray) -> dict:
        steps = np.arange(1, len(self) + 1)
        return {
            "date": self.dates,
            "step": steps,
            "sales": self.sales,
            "predicted_mean": predicted,
        }


def _coefficients(model: Mapping) -> Coefficients:
    betas = np.array([model.get(name) or 0.0 for name in BETAS])
    return Coefficients(
        model.get("intercept", 0.0), betas, model["theta"], model["seasonal_theta"]
    )


def _fit(series: _Series) -> dict:
    train = series.complete()
    if len(train) < MIN_ROWS:
        return {"n_rows": len(train), "status": TOO_SHORT}
    nonconstant_indices = np.flatnonzero(
        np.ptp(train.regressors, axis=0) >= CONSTANT_TOLERANCE
    )
    regressors = train.regressors[:, nonconstant_indices]
    model = seasonal_math.fit(train.sales, regressors)
    errors = seasonal_math.one_step_errors(model, train.sales, regressors)
    variance, loglik = seasonal_math.goodness(errors, train.sales)
    state = seasonal_math.final_state(model, train.sales, regressors)
    return {
        "n_rows": len(train),
        "status": FITTED,
        "regressors": ",".join(REGRESSORS[index] for index in nonconstant_indices),
        "likelihood": SPECIFICATION["likelihood"],
        "intercept": model.intercept,
        **{BETAS[index]: beta for index, beta in zip(nonconstant_indices, model.betas)},
        "theta": model.theta,
        "seasonal_theta": model.seasonal_theta,
        "sigma2": variance,
        "loglik": loglik,
        "last_levels": state.levels,
        "last_errors": state.errors,
    }


def _forecast(model: Mapping, future: _Series) -> np.ndarray:
    state = State(model["last_levels"], model["last_errors"])
    return seasonal_math.forecast(
        _coefficients(model), state, future.filled().regressors
    )


def _to_arrow(key: tuple, results: list[dict], schema: pa.Schema) -> pa.Table:
    """Concatenate dicts of equal-length columns and add the series key. NaN becomes null."""
    batches = []
    for result in results:
        n_rows = len(next(iter(result.values())))
        columns = {
            name: [value.as_py()] * n_rows for name, value in zip(SERIES_ID, key)
        } | result
        arrays = [pa.array(columns[f.name], f.type, from_pandas=True) for f in schema]
        batches.append(pa.record_batch(arrays, schema=schema))
    return pa.Table.from_batches(batches, schema)


def _group_by_series(df: DataFrame):
    # The work is CPU-intensive, so fix the partition count to prevent size-based coalescing.
    return df.repartition(target_parallelism(df.sparkSession), *SERIES_ID).groupBy(
        *SERIES_ID
    )


def _apply_per_series(
    series_df: DataFrame,
    func: Callable[[_Series], list[dict]],
    result_schema: StructType,
) -> DataFrame:
    schema = schemas.schema(schemas.SERIES_ID, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def udf(key, table):
        return _to_arrow(key, func(_Series.from_arrow(table)), arrow_schema)

    return _group_by_series(
        series_df.select(*SERIES_ID, *_SERIES_COLUMNS)
    ).applyInArrow(udf, schema)


def _apply_per_fitted_series(
    series_df: DataFrame,
    models_df: DataFrame,
    predict: Callable[[_Series, Mapping], dict],
) -> DataFrame:
    schema = schemas.schema(schemas.SERIES_ID, _PREDICTION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def udf(key, table, models):
        results = [
            predict(_Series.from_arrow(table), model) for model in models.to_pylist()
        ]
        return _to_arrow(key, results, arrow_schema)

    grouped = _group_by_series(series_df.select(*SERIES_ID, *_SERIES_COLUMNS))
    return grouped.cogroup(_group_by_series(filter_fitted(models_df))).applyInArrow(
        udf, schema
    )


def filter_fitted(models_df: DataFrame) -> DataFrame:
    return models_df.where(F.col("status") == FITTED)


def fit_models(series_df: DataFrame) -> DataFrame:
    """Fit one model per series, excluding rows with nulls.

    Constant regressors are dropped and their beta is null. A series with fewer than three weeks
    of rows is reported as ``too_short`` without failing the job.
    """

    def fit_series(series: _Series) -> list[dict]:
        model = _fit(series) | {"last_date": series.dates[-1].item()}
        return [{name: [model.get(name)] for name in _STORED_FIT_SCHEMA.names}]

    return _apply_per_series(series_df, fit_series, _STORED_FIT_SCHEMA)


def predict_in_sample(series_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return one-step-ahead predictions for the training rows.

    The eight warm-up rows use the previous observation as their prediction, or 0 for the first.
    """

    def predict(series: _Series, model: Mapping) -> dict:
        series = series.complete()
        predicted = np.concatenate([[0.0], series.sales])[:-1]
        if len(series) > WARM_UP:
            coefficients = _coefficients(model)
            errors = seasonal_math.one_step_errors(
                coefficients, series.sales, series.regressors
            )
            predicted[WARM_UP:] = (series.sales - errors)[WARM_UP:]
        return series.with_predictions(predicted)

    return _apply_per_fitted_series(series_df, models_df, predict)


def forecast(future_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Forecast the rows in ``future_df``, which must immediately follow the training rows.

    Only their dates and regressors are used; null regressors are treated as 0.
    """
    return _apply_per_fitted_series(
        future_df,
        models_df,
        lambda series, model: series.with_predictions(_forecast(model, series)),
    )


def predict_with_fixed_coefficients(
    series_df: DataFrame, model: Mapping[str, float]
) -> DataFrame:
    """Apply one set of coefficients, keyed by model table column name, to every series.

    Historical rows are predicted one step ahead (phase ``fitted``) and live rows are forecast
    from the end of the history (phase ``forecast``).
    """
    coefficients = _coefficients(model)

    def predict(series: _Series) -> list[dict]:
        series = series[~np.isnan(series.sales)].filled()
        live_mask = series.dates >= np.datetime64(FIRST_LIVE_DAY)
        history = series[~live_mask]
        future = series[live_mask]
        if len(history) < WARM_UP:
            return []
        errors = seasonal_math.one_step_errors(
            coefficients, history.sales, history.regressors
        )
        state = seasonal_math.final_state(
            coefficients, history.sales, history.regressors
        )
        forecasts = seasonal_math.forecast(coefficients, state, future.regressors)
        return [
            series.with_predictions(np.concatenate([history.sales - errors, forecasts]))
        ]

    phase = F.when(is_live(F.col("date")), "forecast").otherwise(FITTED)
    predictions_df = _apply_per_series(series_df, predict, _PREDICTION_SCHEMA).where(
        F.col("step") > WARM_UP
    )
    return predictions_df.select(
        *SERIES_ID, "date", phase.alias("phase"), "sales", "predicted_mean"
    )


def rolling_forecasts(series_df: DataFrame) -> DataFrame:
    """Backtest each series on every live biweek, using an expanding training window.

    ``naive`` is a seasonal naive baseline that repeats the last seven training observations.
    Each series is shuffled once, regardless of the number of biweeks.
    """

    def backtest_series(series: _Series) -> list[dict]:
        results = []
        live_days = series.dates[series.dates >= np.datetime64(FIRST_LIVE_DAY)].tolist()
        for biweek in sorted(set(map(Biweek.containing, live_days))):
            start = np.datetime64(biweek.start)
            end = np.datetime64(biweek.end)
            train = series[series.dates < start].complete()
            test = series[(series.dates >= start) & (series.dates <= end)]
            model = _fit(train)
            if model["status"] == FITTED:
                metadata = {
                    "year": biweek.year,
                    "biweek": biweek.number,
                    "n_train": len(train),
                }
                columns = {
                    "sales": test.sales,
                    "predicted_mean": _forecast(model, test),
                    "naive": np.resize(train.sales[-SEASON:], len(test)),
                }
                results.append(
                    {name: [value] * len(test) for name, value in metadata.items()}
                    | columns
                )
        return results

    return _apply_per_series(series_df, backtest_series, _BACKTEST_SCHEMA)
