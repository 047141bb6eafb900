"""Every named answer equals its reference SQL run in DuckDB, on two sets of tables.

``sf0.01`` is the ordinary data; the ``odd`` copy, when present, adds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from apotheca.plans import answers
from apotheca.plans.answer_sql import ANSWER_SQL
from tests.conftest import assert_same_rows, data_root, duck_over

STREAMING = {"refresh_on_arrival", "streaming_dispense_rollup"}
BATCH_NAMES = sorted(set(ANSWER_SQL) - STREAMING)


def _folders():
    root = data_root()
    folders = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_answer_matches_sql(spark, folder, con, name):
    df = getattr(answers, name)(spark, folder)
    assert_same_rows(df, con, ANSWER_SQL[name])
