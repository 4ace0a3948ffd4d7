"""Every job that has a DuckDB statement returns the same rows as it."""

import os

import pytest

from shopstream.plans import jobs
from shopstream.plans.oracles import ORACLES
from tests.compare import canon, diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

JSON_COLUMNS = {"log_intake": ("stamped",), "order_capture": ("value",), "order_rejects": ("value",)}


def _scales():
    root = data_root()
    return [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, scale):
    base = os.path.join(data_root(), scale)
    df = getattr(jobs, name)(spark, base)
    cols = df.columns
    json_idx = [cols.index(c) for c in JSON_COLUMNS.get(name, ())]
    expected = canon(duck_rows(duck(base), ORACLES[name], cols), json_idx)
    actual = canon(spark_rows(df, cols), json_idx)
    assert actual == expected, diff(expected, actual)
