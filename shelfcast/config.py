"""Business constants for the forecasting pipeline."""

from datetime import date

# Earlier dates are historical. From this date, data arrives daily and is batched by half month.
FIRST_LIVE_DAY = date(2017, 7, 1)
FIRST_BIWEEK_END_DAY = 15

# Datasets required for every live day.
DAILY_DATASETS = ("holidays_events", "oil", "train", "transactions")

# Threshold between low and high oil prices, and the exclusive cutoff date for the price medians.
OIL_THRESHOLD = 71.5
OIL_MEDIAN_CUTOFF_DATE = date(2017, 8, 15)

# Box-Cox settings: the measures to transform, an offset to handle zeros, and the lambda bounds.
BOXCOX_MEASURES = ("sales", "onpromotion", "transactions")
BOXCOX_OFFSET = 0.01
LAMBDA_RANGE = (-2.0, 2.0)

# Window size of the moving average used as the baseline for holiday effects.
MOVING_AVERAGE_DAYS = 15

# Fixed sets of categories, each mapped to its indicator column.
HOLIDAY_TYPE_COLUMNS = {
    "Additional": "holiday_type_additional",
    "Bridge": "holiday_type_bridge",
    "Event": "holiday_type_event",
    "Holiday": "holiday_type_holiday",
    "Transfer": "holiday_type_transfer",
    "TransferredHoliday": "holiday_type_transferred_holiday",
    "Work Day": "holiday_type_work_day",
}
STORE_TYPE_COLUMNS = {letter: f"store_type_{letter.lower()}" for letter in "ABCDE"}

HOLIDAY_FLAGS = ("ntl_holiday", "rgnl_holiday", "lcl_holiday")
PRESENCE_FLAGS = ("exists_promotion", "exists_transaction")
OIL_FEATURES = ("oil_price_status", "low_oil_price", "high_oil_price")

# The 19 columns averaged into the daily series, and the regressors used by the series models.
SERIES_FEATURES = (
    *BOXCOX_MEASURES,
    *HOLIDAY_FLAGS,
    "hmv",
    *PRESENCE_FLAGS,
    *OIL_FEATURES,
    *HOLIDAY_TYPE_COLUMNS.values(),
)
REGRESSORS = ("hmv", *PRESENCE_FLAGS)

# Storage layout: the folder for each training stage, in execution order, and the marker file
# written when a stage completes a batch.
STAGE_FOLDERS = {
    "subprime": "processed/sarimax-subprime",
    "prime": "processed/sarimax-prime",
    "series_models": "sarimax",
    "stack_features": "processed/xgboost-prime",
    "stack_model": "xgboost",
}
DAILY_FOLDER = "raw/daily"
MARKER_FILE = "_COMPLETE"

# Model registry name of the deployed ensemble.
ENSEMBLE_NAME = "xgbsr"
