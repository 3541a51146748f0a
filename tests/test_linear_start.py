"""Tests for the linear baseline that initializes boosting, using synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from quarterwatt.models import boosting, linear
from quarterwatt.models.settings import DEFAULT_PARAMS

FEATURES = ["large", "twin", "whole", "constant"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"large": rng.normal(5000, 300, 900), "constant": 0.1})
    pdf["twin"], pdf["whole"] = pdf.large * 2, rng.integers(0, 7, len(pdf))
    pdf["target"] = 0.8 * pdf.large - 40 * pdf.whole + rng.normal(0, 50, len(pdf))
    return pdf.assign(zone_id=1, slot_ts=range(len(pdf)))


@pytest.mark.parametrize("size", [1, 3, 900])
def test_linear_baseline_matches_mllib(spark, table, size):
    df = spark.createDataFrame(pa.table(table[:size])).repartition(5)
    # MLlib may give a constant feature an arbitrary weight due to rounding error in its variance.
    assembled_df = VectorAssembler(
        inputCols=FEATURES[:-1], outputCol="features"
    ).transform(df)
    expected = LinearRegression(labelCol="target", regParam=linear.L2_PENALTY).fit(
        assembled_df
    )
    baseline = linear.fit_linear_baseline(df, FEATURES)
    *weights, constant_weight = baseline.weights.values()
    assert (
        weights == pytest.approx(list(expected.coefficients), rel=1e-5)
        and constant_weight == 0
    )
    assert baseline.intercept == pytest.approx(expected.intercept, rel=1e-5)


def test_linear_baseline_fits_in_single_pass(spark, table, monkeypatch):
    df = spark.createDataFrame(pa.table(table))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(boosting, "boost", lambda *_: [])
    model = boosting.fit(df.mapInArrow(count_rows, df.schema), FEATURES, DEFAULT_PARAMS)
    assert model.start.weights["whole"] == pytest.approx(-40, abs=3)
    assert rows_read.value == len(table)
