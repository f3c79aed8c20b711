"""Models over cleaned order lines, trained with Spark MLlib on the executors.

* ``customer_kmeans_segments``: behaviour segments from recency, frequency and spend
  (k-means, with k-means|| initialisation);
* ``category_revenue_forecast``: next months' revenue per category from a linear trend
  fitted to each category's monthly history (SQL regression aggregates);
* ``refund_propensity_model``: a logistic regression scoring lines by their chance of
  being refunded, evaluated on held-out orders.

Features are built with DataFrame aggregates and checkpointed to the shared folder
before fitting, so each training iteration scans the small feature table instead of
recomputing the cleaning.  Only the fitted model parameters (a few centres or
coefficients) ever reach Spark's driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.columns import EXPORT_COLUMNS
from ordermart.functions.money import exact_sum, round_decimal
from ordermart.functions.parsing import month_start, parse_integer
from ordermart.operators.common import materialize, with_global_value

DEFAULT_SEGMENTS = 4
DEFAULT_SEED = 7
FORECAST_HORIZON = 3
# Share of orders held out to evaluate the refund model, by a hash of the order id.
HOLDOUT_BUCKETS = 10
TRAIN_BUCKETS = 8


def customer_features(cleaned: DataFrame) -> DataFrame:
    """Recency (days before the latest order date in the data), frequency (distinct
    orders) and spend (revenue) per customer.

    Lines are aggregated per customer once, keeping a group for lines without a
    customer so that the latest order date covers every line; that small table is
    checkpointed, and the latest date is read from it rather than from the lines.
    """
    per_order = cleaned.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("_last"), exact_sum("total_amount").alias("_revenue")
    )
    per_customer = materialize(per_order.groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.count("order_id").alias("orders"),
        F.sum("_revenue").alias("_revenue"),
    ))
    latest = per_customer.agg(F.max("_last").alias("latest"))
    out = with_global_value(per_customer.filter(F.col("customer_id").isNotNull()), latest, "_latest")
    return out.select(
        "customer_id",
        F.datediff("_latest", "_last").cast("int").alias("recency_days"),
        "orders",
        F.coalesce(round_decimal(F.col("_revenue")), F.lit(0.0)).alias("revenue"),
    )


def customer_kmeans_segments(
    cleaned: DataFrame, k: int = DEFAULT_SEGMENTS, seed: int = DEFAULT_SEED, max_iter: int = 30
) -> DataFrame:
    """Assign every customer to one of ``k`` segments by recency, frequency and spend.

    Frequency and spend are log-scaled (they are heavy-tailed), all three standardised,
    then clustered with k-means.  Customers without a dated order count as least recent.
    """
    features = customer_features(cleaned)
    oldest = features.agg(F.max("recency_days").alias("oldest"))
    features = with_global_value(features, oldest, "_oldest").withColumn(
        "_recency", F.coalesce(F.col("recency_days"), F.col("_oldest") + 1, F.lit(0)).cast("double")
    ).drop("_oldest")
    prepared = materialize(features.withColumn("_frequency", F.log1p("orders")).withColumn(
        "_spend", F.log1p(F.greatest(F.col("revenue"), F.lit(0.0)))
    ))
    assembler = VectorAssembler(inputCols=["_recency", "_frequency", "_spend"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(prepared)
    return model.transform(prepared).select(
        "customer_id", "recency_days", "orders", "revenue", F.col("segment").cast("int").alias("segment")
    )


def monthly_category_revenue(cleaned: DataFrame) -> DataFrame:
    """Exact revenue per category and order month (dated lines only)."""
    return (
        cleaned.filter(F.col("order_date").isNotNull())
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(exact_sum("total_amount").cast("double").alias("revenue"))
    )


def category_revenue_forecast(cleaned: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months after the last month
    with data, from a least-squares linear trend over the category's monthly revenue.

    A category with a single month is forecast flat at that month's revenue;
    forecasts are not negative.  The monthly table (categories times months) is
    checkpointed, so finding the last month does not recompute it.
    """
    monthly = materialize(monthly_category_revenue(cleaned))
    last = monthly.agg(F.max("month").alias("last_month"))
    indexed = with_global_value(monthly, last, "_last").withColumn(
        "t", F.months_between("month", "_last").cast("double")
    )
    fits = indexed.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.count(F.lit(1)).alias("history_months"),
        F.first("_last").alias("_last"),
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    predicted = F.when(
        F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col("step")
    ).otherwise(F.col("mean_revenue"))
    return ahead.select(
        "category",
        F.add_months("_last", F.col("step")).alias("month"),
        F.round(F.greatest(predicted, F.lit(0.0)), 2).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        "history_months",
    )


def refund_labels(raw: DataFrame) -> DataFrame:
    """Per typed (order_id, item_id): 1 when some exported copy has status ``refund``."""
    status = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    return (
        raw.select(
            parse_integer("order_id").alias("order_id"),
            parse_integer("item_id").alias("item_id"),
            (status == "refund").cast("int").alias("_refund"),
        )
        .filter(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("order_id", "item_id")
        .agg(F.max("_refund").alias("refunded"))
    )


def _number(c):
    """A numeric feature with NULL and NaN read as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(F.coalesce(col, F.lit(0.0)), F.lit(0.0))


def _level(c):
    """A categorical level; empty text becomes ``unknown`` (indexers reject '')."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("unknown")).otherwise(c)


def refund_training_rows(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Cleaned lines with their refund label and model features (status itself is not
    a feature: the refund copy is what the label is made of)."""
    rows = cleaned.join(refund_labels(raw.select(*EXPORT_COLUMNS)), ["order_id", "item_id"], "left")
    tenure = F.datediff("order_date", "customer_since") / F.lit(365.25)
    return rows.select(
        "order_id", "item_id",
        F.coalesce("refunded", F.lit(0)).cast("double").alias("label"),
        _number("quantity").alias("quantity"),
        _number("unit_price").alias("unit_price"),
        _number("discount_percent").alias("discount_percent"),
        _number("free_products").alias("free_products"),
        _number("age").alias("age"),
        _number(tenure.cast("double")).alias("tenure_years"),
        F.coalesce(F.dayofweek("order_date").isin(1, 7).cast("double"), F.lit(0.0)).alias("weekend"),
        _level(F.lower("category")).alias("category"),
        _level(F.lower("payment_method")).alias("payment_method"),
        _level(F.upper("gender")).alias("gender"),
        (F.pmod(F.xxhash64("order_id"), F.lit(HOLDOUT_BUCKETS)) < TRAIN_BUCKETS).alias("_train"),
    )


def logistic_score(coefficients, intercept: float, features: str = "_features"):
    """Probability of the positive class from fitted coefficients, as built-in
    expressions (scoring never ships the fitted model object to executors)."""
    weights = F.array(*[F.lit(float(w)) for w in coefficients])
    products = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) + F.lit(float(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def refund_propensity_model(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Train on 80% of orders and score every line; returns order_id, item_id, the
    label, the refund score, the split and the held-out area under the ROC curve."""
    rows = materialize(refund_training_rows(cleaned, raw))
    categorical = ["category", "payment_method", "gender"]
    numeric = ["quantity", "unit_price", "discount_percent", "free_products", "age", "tenure_years", "weekend"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"_{c}_ix" for c in categorical], outputCols=[f"_{c}_oh" for c in categorical])
    assembler = VectorAssembler(inputCols=numeric + [f"_{c}_oh" for c in categorical], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True)
    positives = rows.filter("_train").agg(F.avg("label").alias("rate"))
    weighted = with_global_value(rows, positives, "_rate").withColumn(
        "_weight",
        F.when(F.col("label") == 1, 0.5 / F.greatest(F.col("_rate"), F.lit(1e-9)))
        .otherwise(0.5 / F.greatest(1 - F.col("_rate"), F.lit(1e-9))),
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_weight", maxIter=50, regParam=0.01)
    features = Pipeline(stages=[*indexers, encoder, assembler, scaler]).fit(weighted.filter("_train"))
    prepared = features.transform(weighted)
    fitted = lr.fit(prepared.filter("_train"))
    scored = prepared.withColumn("refund_score", logistic_score(fitted.coefficients.toArray(), fitted.intercept))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="refund_score")
    held_out = scored.filter(~F.col("_train"))
    auc = evaluator.evaluate(held_out) if held_out.limit(1).count() else None
    return scored.select(
        "order_id", "item_id", F.col("label").cast("int").alias("refunded"), "refund_score",
        F.when(F.col("_train"), "train").otherwise("test").alias("split"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
