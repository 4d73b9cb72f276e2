"""Time series jobs on `monthly_sales`, using the latest report for each series and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.parsing import parse_month
from fitloom.operators.timeseries import arima, gaps, series, stationarity
from fitloom.operators.timeseries.arima import ArimaOrder
from fitloom.plans.catalog import job
from fitloom.runtime import materialize
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table


def _read_log_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.log_values(
        series.latest_monthly_values(read_table(spark, data_dir, "monthly_sales"))
    )


@job
def sales_series_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw sales reports and add the log transform, first difference and moving average."""
    prepared = materialize(
        series.with_diff_and_moving_avg(_read_log_sales(spark, data_dir))
    )
    raw_sales = read_table(spark, data_dir, "monthly_sales")
    total_count, valid_count = raw_sales.agg(
        F.count("*"), F.count(parse_month("sales_month"))
    ).first()
    used_count = prepared.count()
    Outputs(spark, output_dir).figures(
        "validation",
        used=used_count,
        invalid_month=total_count - valid_count,
        replaced_or_not_positive=valid_count - used_count,
    )
    return prepared


@job
def sales_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, seasonal and residual components."""
    return series.decompose(
        series.latest_monthly_values(read_table(spark, data_dir, "monthly_sales"))
    )


@job
def sales_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each log series and its first difference for stationarity."""
    return stationarity.stationarity_tests(_read_log_sales(spark, data_dir))


@job
def sales_differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Dickey-Fuller p-values to determine whether each log series is stationary at differencing order 0 or 1."""
    return stationarity.differencing_orders(_read_log_sales(spark, data_dir))


@job
def sales_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of each differenced log series to guide ARIMA order selection."""
    return stationarity.autocorrelations(_read_log_sales(spark, data_dir))


@job
def sales_arima_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three ARIMA orders to each log series with at least four years of data and select the best by AIC."""
    return arima.compare_orders(
        _read_log_sales(spark, data_dir),
        [ArimaOrder(2, 0, 2), ArimaOrder(3, 0, 2), ArimaOrder(3, 1, 2)],
    )


@job
def sales_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months ahead with ARIMA(3,0,2) on log sales, for each series with at least four years of data."""
    forecasts = arima.forecast_series(
        _read_log_sales(spark, data_dir), ArimaOrder(3, 0, 2), steps=12
    )
    return forecasts.select(
        "series_id",
        "step",
        "month_start",
        "mean",
        "ar",
        "ma",
        "log_forecast",
        "forecast",
    )


@job
def sales_arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample ARIMA(3,0,2) predictions and residuals for each series with at least four years of data."""
    fitted = arima.predict_in_sample(
        _read_log_sales(spark, data_dir), ArimaOrder(3, 0, 2)
    )
    return fitted.select(
        "series_id",
        "month_start",
        "log_units",
        "mean",
        "ar",
        "ma",
        "predicted",
        "residual",
    )


@job
def sales_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing months and forecast the next 12 per series, with 95% intervals from an exact-likelihood model."""
    return gaps.gap_intervals(
        _read_log_sales(spark, data_dir), ArimaOrder(3, 0, 2), ahead=12
    )
