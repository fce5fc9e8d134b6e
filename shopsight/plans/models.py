"""Jobs for the sales forecast, customer segmentation and customer lifetime value.

Models read the typed joined lines (nulls kept, no date filter). Per-customer
feature tables are checkpointed to the shared folder before the iterative
fits, so each k-means pass reads a small stored table instead of recomputing
the join and aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.models import clv, forecast, prep, segments
from shopsight.models.prep import select_numeric_features as numeric_features
from shopsight.operators import customers
from shopsight.operators.joins import star_join
from shopsight.plans.sales import clv_features, joined_lines, rfm
from shopsight.session import job_dir, shared_dir
from shopsight.sources.tables import SalesTables, table_path


# ---- sales forecast ----------------------------------------------------------------------

def select_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's features: numeric columns of the tables as they are, except the label and ids,
    as far as the joined lines hold any value of them."""
    tables = [spark.read.parquet(table_path(data_dir, name)) for name in SalesTables._fields]
    joined = star_join(*tables)
    feats = numeric_features(joined)
    held = joined.agg(*[F.count(c).alias(c) for c in feats])
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), F.col(c).alias("n")) for i, c in enumerate(feats, 1)])
    return held.select(F.inline(rows)).where("n > 0").select("pos", "feature")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lines flagged test (about 20%, seed 17) or train."""
    return forecast.forecast_lines(joined_lines(spark, data_dir)).select(
        "TransactionID", "ProductID", "Date", "is_test")


def _fit(spark: SparkSession, data_dir: str) -> forecast.SalesForecast:
    shared_dir(spark)
    return forecast.fit_sales_forecast(joined_lines(spark, data_dir))


def _preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fit_preparation(joined_lines(spark, data_dir)).table(spark)


def impute_median_with_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median of each feature and whether it gets a missing indicator."""
    return (_preparation(spark, data_dir).where(~F.col("feature").endswith("_missing"))
            .select("feature", "train_median", "indicator"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, population standard deviation and scale of each model column."""
    return _preparation(spark, data_dir).select("feature", "train_mean", "train_std", "scale")


def sales_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forecast, persist the model and write test predictions; return them."""
    out = out_dir or job_dir(spark, "sales_forecast")
    fc = _fit(spark, data_dir)
    fc.save(out)
    fc.predictions().write.mode("errorifexists").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, MAE, MSE and RMSE of the forecast on its test lines."""
    return prep.regression_metrics(_fit(spark, data_dir).predictions())


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actual and predicted totals over the test lines."""
    return forecast.forecast_monthly(_fit(spark, data_dir).predictions())


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next day after the last sale and the model's value at average features."""
    return forecast.next_day_forecast(_fit(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R squared, reliability and the next-day prediction, in one row."""
    return forecast_summary_of(joined_lines(spark, data_dir))


def forecast_summary_of(joined: DataFrame) -> DataFrame:
    """``forecast_summary`` over given joined lines."""
    spark = joined.sparkSession
    shared_dir(spark)
    fc = forecast.fit_sales_forecast(joined)
    m = {r["is_test"]: r["r2"] for r in forecast.forecast_summary_metrics(fc).collect()}
    nxt = forecast.next_day_forecast(fc).first()
    train, test = m.get(False), m.get(True)
    rel = None
    if train is not None and test is not None:
        rel = round((train + test) / 2, 2) * 100
    row = (None if train is None else round(train, 4), None if test is None else round(test, 4),
           rel, nxt["next_day"], nxt["predicted"])
    return spark.createDataFrame([row], "train_r2 double, test_r2 double, reliability double, "
                                        "next_day date, next_day_value double")


# ---- segmentation ------------------------------------------------------------------------

def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled RFM features of customers with all three values, checkpointed."""
    shared_dir(spark)
    return segments.scaled_rfm(rfm(spark, data_dir)).checkpoint()


def _segmentation(spark: SparkSession, data_dir: str):
    return _segmented(segment_features(spark, data_dir))


def segmentation_of(joined: DataFrame):
    """(features, curve, fitted segmentation) over given joined lines."""
    shared_dir(joined.sparkSession)
    return _segmented(segments.scaled_rfm(customers.rfm(joined)).checkpoint())


def _segmented(feats: DataFrame):
    sw = segments.sweep(feats)
    k = segments.choose_k(sw.curve, limit=sw.distinct)
    return feats, sw.curve, segments.segment_customers(feats, k, initial=sw.centres.get(k))


def wcss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on scaled customer RFM values."""
    curve = segments.wcss_curve(segment_features(spark, data_dir))
    return spark.createDataFrame(curve, "k int, wcss double")


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of segments at the elbow of the curve (3 when there is none)."""
    sw = segments.sweep(segment_features(spark, data_dir))
    elbow = segments.kneedle_elbow(sw.curve)
    k = segments.choose_k(sw.curve, limit=sw.distinct)
    return spark.createDataFrame([(k, elbow is not None)], "k int, elbow_found boolean")


def customer_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label customers with a k-means segment at the elbow k; write and return them."""
    out = out_dir or job_dir(spark, "customer_segmentation")
    _, _, seg = _segmentation(spark, data_dir)
    (seg.customers.select("CustomerID", "Recency", "Frequency", "Monetary", "Segment")
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal components of each customer's scaled RFM values."""
    return segments.pca_projection(segment_features(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency, monetary value and size of each segment."""
    _, _, seg = _segmentation(spark, data_dir)
    return segments.segment_summary(seg.customers)


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the segmentation."""
    _, _, seg = _segmentation(spark, data_dir)
    return spark.createDataFrame([(segments.davies_bouldin(seg.customers),)], "dbi double")


def segmentation_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability score and label of the segmentation from its Davies-Bouldin index."""
    _, _, seg = _segmentation(spark, data_dir)
    dbi = segments.davies_bouldin(seg.customers)
    score, label = segments.reliability(dbi)
    return spark.createDataFrame([(dbi, score, label)], "dbi double, reliability double, label string")


# ---- lifetime value ----------------------------------------------------------------------

def _clv(spark: SparkSession, data_dir: str) -> clv.LifetimeValue:
    shared_dir(spark)
    return clv.clv_predict(clv_features(spark, data_dir).checkpoint())


def clv_of(joined: DataFrame) -> clv.LifetimeValue:
    """The fitted lifetime-value model over given joined lines."""
    shared_dir(joined.sparkSession)
    return clv.clv_predict(customers.clv_features(customers.clv_lines(joined)).checkpoint())


def clv_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict lifetime value for every customer; persist the model and the scores."""
    out = out_dir or job_dir(spark, "clv_predict")
    fit = _clv(spark, data_dir)
    fit.model.write().save(f"{out}/model")
    fit.scored.write.mode("errorifexists").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def clv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality of the lifetime-value model."""
    return clv.clv_metrics(_clv(spark, data_dir).scored)


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of actual and predicted lifetime value."""
    return clv.clv_histogram(_clv(spark, data_dir).scored)


def clv_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest predicted lifetime value."""
    return clv.clv_top_customers(_clv(spark, data_dir).scored)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: RFM values, lifetime-value features and segment."""
    base = rfm(spark, data_dir)
    feats = clv_features(spark, data_dir).select(
        "CustomerID", "CustomerAge", "AvgDiscount", "AvgQuantity", "TotalTransactions")
    _, _, seg = _segmentation(spark, data_dir)
    labels = seg.customers.select("CustomerID", "Segment")
    return (base.join(feats, "CustomerID", "left").join(labels, "CustomerID", "left")
            .select("CustomerID", "Recency", "Frequency", "Monetary", "CustomerAge",
                    "AvgDiscount", "AvgQuantity", "TotalTransactions", "Segment"))
