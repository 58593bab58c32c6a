"""The library stands alone, and its command line runs a job end to end."""

from __future__ import annotations

import os
import pathlib
import re

import pytest

from conftest import data_dir

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_library_and_tests_import_only_the_library():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("chirpstat", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not pattern.search(path.read_text()), path


def test_command_line_run_writes_a_new_folder(spark, scratch):
    from chirpstat.__main__ import main
    out = os.path.join(scratch, "cli-top")
    assert main(["run", "top_hashtags", "--base", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["window_start", "rank", "hashtag", "count"]
    with pytest.raises(Exception):
        main(["run", "top_hashtags", "--base", data_dir("sf0.001"), "--out", out])
