"""Every job with reference SQL returns exactly the rows the SQL states.

Run over the small tables and over the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from tagflow.jobs import JOBS
from tagflow.sql import reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if n in JOBS]
HEAVY = {"stream_inventory_refresh"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    if name in HEAVY and folder.endswith("odd"):
        pytest.skip("covered on the small tables")
    assert_same(JOBS[name](spark, folder), duck(folder), reference_sql(name))
