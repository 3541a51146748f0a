"""Tests for the partitioning and file layout of the wide feature matrices."""

import re
from pathlib import Path

import pyarrow.orc as orc

from quarterwatt import DAM, RTM, Workspace
from quarterwatt.jobs.matrices import training_matrix
from quarterwatt.plans.inputs import HISTORY_AS_OF, load_market_inputs


def assert_stored_in_slot_order(spark, tables_dir, base_dir, market):
    row_count = training_matrix(
        Workspace(spark, str(base_dir), tables_dir), market, HISTORY_AS_OF
    ).count()
    files = [orc.ORCFile(str(path)) for path in Path(base_dir).rglob("*.orc")]
    assert sum(file.nrows for file in files) == row_count > 0
    for file in files:
        assert file.compression_size >= 1 << 16
        assert file.read(["slot_ts"])["slot_ts"].to_pandas().is_monotonic_increasing


def test_day_ahead_matrix_files_are_sorted_by_slot(spark, small_tables, tmp_path):
    assert_stored_in_slot_order(spark, small_tables, tmp_path, DAM)


def test_real_time_matrix_files_are_sorted_by_slot(spark, small_tables, tmp_path):
    assert_stored_in_slot_order(spark, small_tables, tmp_path, RTM)


def test_matrix_partition_count_scales_with_history_size(
    spark, small_tables, monkeypatch, capsys
):
    file_size = Path(small_tables, "market_history.parquet").stat().st_size
    monkeypatch.setattr(
        "quarterwatt.features.matrix.FILE_BYTES_PER_WIDE_TASK", file_size / 299.5
    )
    load_market_inputs(
        spark, small_tables, DAM, HISTORY_AS_OF
    ).training_matrix().explain()
    (exchange,) = (
        line for line in capsys.readouterr().out.splitlines() if "rangepart" in line
    )
    assert "rangepartitioning(block_day" in exchange and ", 300)" in exchange


def test_matrix_shuffle_excludes_derived_columns(spark, small_tables, capsys):
    load_market_inputs(
        spark, small_tables, RTM, HISTORY_AS_OF
    ).training_matrix().explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    (exchange,) = (
        node for node in nodes if ") Exchange" in node and "rangepartitioning" in node
    )
    assert "mcp_rtm#" in exchange
    assert not re.search(r"diff_sb_pb|ewma_\d+[hd]#|mcp_rtm_mean|target", exchange)
