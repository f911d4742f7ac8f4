"""Every job with reference SQL returns the same rows and columns as DuckDB over the same tables.

Runs on the smallest scale and on the copy with NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from tests.compare import duckdb_rows, same_rows
from tests.registry import JOBS, REPORTS

FOLDERS = ["sf0.001", "odd"]
CASES = {**REPORTS, **JOBS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, path)
    cols, expected = duckdb_rows(path, sql)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg
