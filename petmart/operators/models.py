"""Models over the star: customer segments, product ratings and category demand.

All three fit on Spark: k-means runs as MLlib's distributed Lloyd iterations,
the rating model is a set of grouped means and the forecast a grouped linear
regression over a monthly series, so the work grows with the data on the
executors and only small model parameters ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.session import checkpoint_dir


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers by recency, frequency and spend.

    Frequency and spend are log-scaled (both are heavy-tailed) and all three
    features standardised, so no one feature dominates the distances.
    Segments are renumbered 0..k-1 by ascending mean spend, so segment
    numbers read the same way between runs.
    """
    features = rfm.select(
        "customer_key", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    # Fitting the scaler and k-means, assigning and renumbering all read the
    # features: checkpoint them once so the star behind them is built once.
    checkpoint_dir(rfm.sparkSession)
    features = features.na.fill(0.0, subset=["_r", "_f", "_m"]).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=40),
    ])
    assigned = pipeline.fit(features).transform(features)
    # k rows: the order of clusters by mean spend, as a renumbering table.
    order = (assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
             .select("_cluster", (F.row_number().over(Window.orderBy("_spend", "_cluster")) - 1).alias("segment")))
    return (assigned.join(F.broadcast(order), "_cluster")
            .select("customer_key", "recency_days", "frequency", "monetary", "segment"))


# Rating model: each feature's effect is its group's mean residual, shrunk
# towards zero as if the group also held this many products at residual zero.
SHRINK = 20.0
RATING_FEATURES = ("product_category", "product_brand", "pet_category", "_price_band")
PRICE_BANDS = 5


def _holdout(nk: F.Column) -> F.Column:
    return F.substring(nk, -1, 1).isin("0", "1", "2", "3")


def _validation(nk: F.Column) -> F.Column:
    return F.substring(nk, -1, 1).isin("4", "5")


def _fit_effects(train: DataFrame, base: F.Column, features: tuple[str, ...]) -> list[tuple[str, DataFrame]]:
    """Backfit one shrunken mean residual per group of each feature, in turn."""
    effects = []
    current = train.withColumn("_fit", base)
    for feat in features:
        # Each step reads the previous one twice (effects and residuals), so
        # both are checkpointed: the plan stays one step deep.
        eff = (current.groupBy(feat)
               .agg((F.sum(F.col("product_rating") - F.col("_fit")) / (F.count(F.lit(1)) + F.lit(SHRINK)))
                    .alias(f"_e_{feat}"))
               .checkpoint())
        effects.append((feat, eff))
        current = (current.join(eff, feat, "left")
                   .withColumn("_fit", F.col("_fit") + F.coalesce(F.col(f"_e_{feat}"), F.lit(0.0)))
                   .drop(f"_e_{feat}")
                   .checkpoint())
    return effects


def _predict(products: DataFrame, base: F.Column, effects: list[tuple[str, DataFrame]]) -> DataFrame:
    scored = products.withColumn("_pred", base)
    for feat, eff in effects:
        scored = (scored.join(eff, feat, "left")
                  .withColumn("_pred", F.col("_pred") + F.coalesce(F.col(f"_e_{feat}"), F.lit(0.0)))
                  .drop(f"_e_{feat}"))
    return scored.withColumn("_pred", F.least(F.greatest(F.col("_pred"), F.lit(1.0)), F.lit(5.0)))


def rating_prediction(products: DataFrame) -> DataFrame:
    """A predicted rating in [1, 5] for every product, rated or not.

    Rated products whose key ends in hex digit 0-3 are held out and never
    read by the fit. The model is the training ratings' median plus
    shrunken group effects of category, brand, animal group and price band
    (price quintile cut points from the training rows). Keys ending in 4-5
    validate the fit against the plain median; the better one is refit on
    all training rows and scores every product.

    The effect tables hold one row per category, brand, animal group or
    band. They are joined plainly: adaptive execution broadcasts one when
    its measured size is under the broadcast threshold and shuffles it
    otherwise, so a catalogue with very many brands still works.
    """
    # Cut points, fits, validation and scoring all read the catalogue:
    # checkpoint it once so the dimension behind it is built once.
    checkpoint_dir(products.sparkSession)
    products = products.checkpoint()
    nk = F.col("product_nk")
    rated = products.where(F.col("product_rating").isNotNull() & ~_holdout(nk))
    cuts = rated.agg(F.percentile_approx("product_price", [i / PRICE_BANDS for i in range(1, PRICE_BANDS)], 1000)
                     .alias("_cuts")).first()["_cuts"] or []
    band = F.lit(0)
    for c in cuts:
        band = band + F.when(F.col("product_price") > F.lit(c), 1).otherwise(0)
    banded = products.withColumn("_price_band", band.cast("int"))
    train = banded.where(F.col("product_rating").isNotNull() & ~_holdout(nk))

    fit_part = train.where(~_validation(nk))
    check_part = train.where(_validation(nk))
    part_median = F.lit(fit_part.agg(F.percentile_approx("product_rating", 0.5, 10_000)).first()[0] or 3.0)
    effects = _fit_effects(fit_part, part_median, RATING_FEATURES)
    checked = _predict(check_part, part_median, effects).agg(
        F.avg(F.abs(F.col("_pred") - F.col("product_rating"))).alias("_model"),
        F.avg(F.abs(part_median - F.col("product_rating"))).alias("_median")).first()
    use_effects = checked["_model"] is not None and checked["_model"] <= checked["_median"]

    median = F.lit(train.agg(F.percentile_approx("product_rating", 0.5, 10_000)).first()[0] or 3.0)
    final = _fit_effects(train, median, RATING_FEATURES) if use_effects else []
    return _predict(banded, median, final).select("product_nk", F.col("_pred").cast("double").alias("predicted_rating"))


def demand_forecast(monthly: DataFrame, history_months: int | None = None) -> DataFrame:
    """Next month's units per product category from a linear trend.

    ``monthly`` holds product_category, month_start and units. Every category
    is given the full calendar from the first to the last month with sales
    (months without sales are zero), and a least-squares line over its last
    ``history_months`` months (by default all) is extended one month ahead, floored at zero.
    The series are one row per category and month, so each window and
    regression reads a bounded number of rows.
    """
    first, last = monthly.agg(F.min("month_start"), F.max("month_start")).first()
    if first is None:
        first = last = "1970-01-01"
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = monthly.select("product_category").distinct().select(
        "product_category", F.explode(months).alias("month_start"))
    series = (grid.join(monthly, ["product_category", "month_start"], "left")
              .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("double")))
    latest = Window.partitionBy("product_category").orderBy(F.col("month_start").desc())
    recent = (series.withColumn("_age", F.row_number().over(latest) - 1)
              .where(F.lit(history_months is None) | (F.col("_age") < F.lit(history_months)))
              .withColumn("_t", -F.col("_age").cast("double")))
    fit = recent.groupBy("product_category").agg(
        F.max("month_start").alias("_last"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg("units").alias("_mean"),
        F.regr_slope("units", "_t").alias("_slope"),
        F.regr_intercept("units", "_t").alias("_intercept"))
    point = F.when(F.col("history_months") >= 2, F.col("_intercept") + F.col("_slope")).otherwise(F.col("_mean"))
    return fit.select(
        "product_category", F.add_months("_last", 1).alias("forecast_month"), "history_months",
        F.round(F.coalesce(F.col("_slope"), F.lit(0.0)), 4).alias("trend_per_month"),
        F.round(F.greatest(point, F.lit(0.0)), 2).alias("forecast_units"))
