"""URL verdicts against SQL on the stored pages."""

from __future__ import annotations

import duckdb
import pytest

from chirpstat.llm.url_filter import PAGE_VERDICTS_SQL, page_verdicts
from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_verdicts(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_dir(scale)}/pages.parquet')")
    assert_same_rows(page_verdicts(spark, data_dir(scale)).collect(), con.execute(PAGE_VERDICTS_SQL).fetchall(), scale)
