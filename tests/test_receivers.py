"""The receiver presets end to end, against reference SQL and their stored reports."""

from __future__ import annotations

import os

from chirpstat.plans import feed_sql as S
from chirpstat.plans import receivers
from conftest import assert_same_rows, data_dir, duck_for


def test_script_receiver(spark, scratch):
    base = data_dir("sf0.01")
    out = os.path.join(scratch, "script")
    got = receivers.script_receiver(spark, base, out).collect()
    assert_same_rows(got, duck_for(base).execute(S.SCRIPT_RECEIVER_SQL).fetchall(), "script_receiver")
    for table in ("posts", "hashtag_counts", "hashtag_totals", "mention_counts", "mention_evolution",
                  "mention_matrix"):
        assert os.path.isdir(os.path.join(out, table)), table
    matrix = spark.read.parquet(os.path.join(out, "mention_matrix"))
    assert matrix.columns == ["entity"] + [f"total_{i}" for i in range(1, 6)]
    latest = spark.table(f"global_temp.{receivers.LATEST_MENTIONS_VIEW}").collect()
    assert len({r["window_start"] for r in latest}) == 1


def test_notebook_receiver(spark, scratch):
    base = data_dir("sf0.01")
    out = os.path.join(scratch, "notebook")
    got = receivers.notebook_receiver(spark, base, out).collect()
    assert_same_rows(got, duck_for(base).execute(S.NOTEBOOK_RECEIVER_SQL).fetchall(), "notebook_receiver")
    top = spark.read.parquet(os.path.join(out, "top_hashtags"))
    assert top.agg({"rank": "max"}).first()[0] <= 5
