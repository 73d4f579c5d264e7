"""Model jobs: hold-out accuracy of ratings, segment structure and the trend forecast."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from petmart.operators import models
from petmart.plans import insights, reports, warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    # "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_rating_prediction_beats_the_mean_on_held_out_products(spark, sf_dir):
    products = warehouse.dim_products(spark, sf_dir).select("product_nk", "product_rating").toPandas()
    predicted = insights.rating_prediction(spark, sf_dir).toPandas()
    assert len(predicted) == len(products)
    assert predicted["predicted_rating"].between(1.0, 5.0).all()
    both = products.merge(predicted, on="product_nk")
    rated = both[both["product_rating"].notna()]
    held_out = rated[rated["product_nk"].str[-1].isin(list("0123"))]
    train = rated[~rated["product_nk"].str[-1].isin(list("0123"))]
    if held_out.empty or train.empty:
        pytest.skip("no hold-out or training products")
    model_error = (held_out["predicted_rating"] - held_out["product_rating"]).abs().mean()
    mean_error = (train["product_rating"].mean() - held_out["product_rating"]).abs().mean()
    assert model_error <= mean_error + 0.05


def test_segments_cover_every_customer_and_order_by_spend(spark, sf_dir):
    rfm = reports.customer_rfm(spark, sf_dir)
    segments = insights.customer_segments(spark, sf_dir, k=4).toPandas()
    assert len(segments) == rfm.count()
    assert segments["customer_key"].is_unique
    assert set(segments["segment"]) <= {0, 1, 2, 3}
    spend = segments.groupby("segment")["monetary"].mean().sort_index()
    assert spend.is_monotonic_increasing


def test_forecast_extends_a_least_squares_line(spark):
    # Twelve months of units growing by 10 a month, then a month with no sales.
    start = dt.date(2021, 1, 1)
    rows = [("Toy", dt.date(2021 + (m // 12), m % 12 + 1, 1), 100 + 10 * m) for m in range(12)]
    rows.append(("Food", start, 5))
    rows.append(("Food", dt.date(2021, 12, 1), 5))
    monthly = spark.createDataFrame(rows, "product_category string, month_start date, units long")
    got = {r["product_category"]: r for r in models.demand_forecast(monthly, history_months=12).collect()}
    assert got["Toy"]["forecast_month"] == dt.date(2022, 1, 1)
    assert got["Toy"]["trend_per_month"] == pytest.approx(10.0)
    assert got["Toy"]["forecast_units"] == pytest.approx(220.0)
    # Food sold in the first and last month only; the ten months between count as zero.
    units = np.array([5.0] + [0.0] * 10 + [5.0])
    slope, intercept = np.polyfit(np.arange(-11, 1, dtype=float), units, 1)
    assert got["Food"]["history_months"] == 12
    assert got["Food"]["forecast_units"] == pytest.approx(max(0.0, round(intercept + slope, 2)), abs=0.01)


def test_forecast_runs_over_the_tables(spark, sf_dir):
    got = insights.demand_forecast(spark, sf_dir).toPandas()
    categories = (warehouse.sales_view(spark, sf_dir).select("product_category").distinct().count())
    assert len(got) == categories
    assert (got["forecast_units"] >= 0).all()
    last = warehouse.sales_view(spark, sf_dir).agg(F.max("month_start")).first()[0]
    assert set(got["forecast_month"]) == {dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)}
