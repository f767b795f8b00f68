"""Forecast next-day page views with a single linear model on log views, shared by all pages."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import ratio_or_zero
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.trends import collected_hours_per_day, lookback_window
from pagetide.runtime import materialize_with_metrics, run_concurrently
from pagetide.sources.store import Table, TableStore

MODEL = "forecast_model"
FORECASTS = Table(
    "forecasts",
    "view_date date, projectcode string, pagename string, previous_pageviews bigint, "
    "actual_pageviews bigint, predicted_pageviews double",
)
ERRORS = Table("errors", "forecasts bigint, model_error double, repeat_error double")

_HISTORY_DAYS = 14
_TEST_DAYS = 7

_logger = logging.getLogger(__name__)


def _log1p_views(views: Column | str) -> Column:
    return F.log1p(F.greatest(views, F.lit(0)))


def build_next_day_examples(daily: DataFrame) -> DataFrame:
    """Build `features` and a next-day target for every page and day with views.

    `view_date` is the target day, and the features use only earlier data. `hours` is the number of
    hours collected on `view_date`. It is null for a day without data, such as the day after the
    archive ends.
    """
    hours_per_day = collected_hours_per_day(daily)
    history_days = F.count("*").over(lookback_window(_HISTORY_DAYS))
    # Both calendar tables are safe to broadcast: one row per day.
    calendar = F.broadcast(hours_per_day.withColumn("history_days", history_days))

    page_window = Window.partitionBy(*PAGE_KEY).orderBy("day")
    history_window = page_window.rangeBetween(-_HISTORY_DAYS, -1)
    next_day_window = page_window.rangeBetween(1, 1)
    log_views = _log1p_views("pageviews")
    with_history = (
        daily.withColumn("day", F.unix_date("view_date"))
        .select(
            "*",
            F.zeroifnull(F.sum("pageviews").over(next_day_window)).alias(
                "actual_pageviews"
            ),
            F.sum(log_views).over(history_window).alias("log_sum"),
            F.count("*").over(history_window).alias("days_seen"),
        )
        .filter(F.col("pageviews") > 0)
        .join(calendar, "view_date")
    )
    mean_log_views = ratio_or_zero(F.col("log_sum"), F.col("history_days"))
    active_day_ratio = ratio_or_zero(F.col("days_seen"), F.col("history_days"))
    # Traffic spread over many hours of a day is far more likely to recur than a single burst.
    hourly_spread = 1 - 1 / F.bit_count("hour_mask")
    features = [
        log_views,
        mean_log_views,
        active_day_ratio,
        hourly_spread,
        F.ln("hours"),
    ]
    features += [
        log_views * hourly_spread,
        log_views * active_day_ratio,
        mean_log_views * hourly_spread,
    ]
    examples = with_history.select(
        F.date_add("view_date", 1).alias("view_date"),
        *PAGE_KEY,
        F.col("pageviews").alias("previous_pageviews"),
        "actual_pageviews",
        array_to_vector(F.array(*features)).alias("features"),
    )
    return examples.join(F.broadcast(hours_per_day), "view_date", "left")


def fit_forecast_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit least squares on log views, weighting days by collected hours to discount outages."""
    estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="hours")
    return estimator.fit(examples.withColumn("label", _log1p_views("actual_pageviews")))


def predict_views(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `predicted_pageviews`, falling back to the previous day's views if there is no model."""
    if model is None:
        naive_forecast = F.col("previous_pageviews").cast("double")
        return examples.withColumn("predicted_pageviews", naive_forecast)
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.ln(F.lit(2.0**63)))
    return model.transform(examples).withColumn("predicted_pageviews", F.expm1(clipped))


def backtest(daily: DataFrame, store: TableStore) -> DataFrame:
    """Fit on the days before the archive's last week, and forecast each day of that week.

    Stores the model, the forecasts, and the errors of both the model and a previous-day baseline.
    """
    in_test = F.col("view_date") > F.date_sub(
        daily.agg(F.max("view_date")).scalar(), _TEST_DAYS
    )
    examples, metrics = materialize_with_metrics(
        build_next_day_examples(daily)
        .dropna(subset="hours")
        .withColumn("in_test", in_test),
        training=F.count_if(~F.col("in_test")),
    )
    model = (
        fit_forecast_model(examples.filter(~F.col("in_test")))
        if metrics["training"]
        else None
    )
    with store.transaction() as transaction:

        def evaluate() -> None:
            transaction.replace(
                FORECASTS, predict_views(examples.filter("in_test"), model)
            )
            transaction.replace(ERRORS, _forecast_metrics(transaction.read(FORECASTS)))

        run_concurrently(
            store.spark, evaluate, lambda: transaction.save_model(MODEL, model)
        )
    _logger.info(
        "forecast errors over the last week: %s", store.read(ERRORS).first().asDict()
    )
    return store.read(FORECASTS)


def forecast_next_day(daily: DataFrame, store: TableStore) -> DataFrame:
    """Forecast the day after the archive ends, using the model stored by `backtest`."""
    model = LinearRegressionModel.load(store.snapshot().model_location(MODEL))
    last_day = daily.agg(F.max("view_date")).scalar()
    next_day_examples = build_next_day_examples(daily).filter(
        F.col("view_date") > last_day
    )
    return predict_views(next_day_examples, model).select(
        "view_date", *PAGE_KEY, "previous_pageviews", "predicted_pageviews"
    )


def _forecast_metrics(forecasts: DataFrame) -> DataFrame:
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        _rmsle("predicted_pageviews").alias("model_error"),
        _rmsle("previous_pageviews").alias("repeat_error"),
    )


def _rmsle(prediction_col: str) -> Column:
    """Return an aggregate for the root mean squared logarithmic error against the actual views."""
    return F.sqrt(
        F.avg((_log1p_views(prediction_col) - _log1p_views("actual_pageviews")) ** 2)
    )
