"""Test the scan count and shuffle size of boosting passes on synthetic data."""

import pickle
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql.functions import lit

from quarterwatt.models import boosting, growth
from quarterwatt.models.model import pack_features
from quarterwatt.models.settings import BoostingParams
from quarterwatt.sinks.files import materialize
from tests.landing import slots

DEEP_TREE_SETTINGS = BoostingParams(
    n_trees=2, max_depth=5, learning_rate=0.5, min_leaf_rows=5, max_bins=300
)


@pytest.fixture(scope="module")
def rows(spark):
    pdf = pd.DataFrame(np.random.default_rng(0).random((800, 3)), columns=list("abc"))
    pdf["target"] = 1000 * pdf.a + 700 * pdf.b + 400 * pdf.c
    pdf = pdf.assign(zone_id=1, slot_ts=slots(datetime(2023, 1, 1), len(pdf)))
    df = spark.createDataFrame(pa.table(pdf)).withColumn("is_valid", lit(False))
    return materialize(df.select("*", pack_features("abc")).coalesce(1))


def test_empty_bins_at_deep_levels_are_not_shuffled(rows, monkeypatch):
    expected = boosting.boost(rows, [DEEP_TREE_SETTINGS], tasks=1)
    original_decided = boosting._decided
    original_partition_by = RDD.partitionBy
    cell_counts = []
    shuffle_bytes = []

    def record_cell_count(pairs, boosters, jobs, *args):
        cell_counts.append(
            pairs.getNumPartitions()
            * sum(query.cells for job in jobs for _, query in job)
        )
        return original_decided(pairs, boosters, jobs, *args)

    def record_shuffle_bytes(pair_rdd, *args):
        shuffle_bytes.append(len(pickle.dumps(pair_rdd.collect())))
        return original_partition_by(pair_rdd, *args)

    monkeypatch.setattr(boosting, "_decided", record_cell_count)
    monkeypatch.setattr(RDD, "partitionBy", record_shuffle_bytes)
    assert boosting.boost(rows, [DEEP_TREE_SETTINGS], tasks=4) == expected
    assert sum(shuffle_bytes) < sum(cell_counts)


def test_jobs_share_one_scan_when_task_rows_fit_in_memory(rows, monkeypatch):
    original_decided, scans = boosting._decided, []
    monkeypatch.setattr(
        boosting, "_decided", lambda *args: scans.append(1) or original_decided(*args)
    )
    monkeypatch.setattr(boosting, "_FEWEST_SHARE_ROWS", 200)

    def fit_and_count_scans() -> tuple[list, int]:
        scans.clear()
        return boosting.boost(
            rows, [DEEP_TREE_SETTINGS, DEEP_TREE_SETTINGS], tasks=8
        ), len(scans)

    baseline_models, baseline_scans = fit_and_count_scans()
    monkeypatch.setattr(growth, "_QUESTION_CELLS", 4000)
    monkeypatch.setattr(boosting, "_CELLS_PER_JOB", 7000)
    assert fit_and_count_scans() == (baseline_models, baseline_scans)
    monkeypatch.setattr(boosting, "_MOST_HELD_BYTES", 0)
    streamed_models, streamed_scans = fit_and_count_scans()
    assert streamed_models == baseline_models and streamed_scans > baseline_scans
