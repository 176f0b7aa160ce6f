"""Session settings, the checkpoint folder and the command line."""

from __future__ import annotations

import os

from textcite import cli
from textcite.session import checkpoint_dir, scale_settings


def test_scale_settings_bounds():
    small = scale_settings(1 << 30, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    huge = scale_settings(100 << 40, 4000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 204_800
    assert "RocksDB" in huge["spark.sql.streaming.stateStore.providerClass"]


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_cli_lists_every_query():
    names = cli.available()
    assert {"word_count", "top_cited_titles", "citation_pagerank"} <= set(names)
    assert all(not n.startswith("_") for n in names)


def test_cli_writes_a_query(spark, scratch_dir, sf0001):
    out = os.path.join(scratch_dir, "top")
    cli.main(["top_cited", sf0001, out])
    assert spark.read.parquet(out).count() == 10
