"""Every query that has a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import data_dir
from oracle import assert_same, duck, rows_of_spark, rows_of_sql

MODULES = ["flights", "cascades", "text", "records", "streams"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"contrail.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m}.{fn.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql(spark, fn, sql, folder):
    path = data_dir(folder)
    assert_same(rows_of_spark(fn(spark, path)), rows_of_sql(duck(path), sql))
