"""Every query with reference SQL returns exactly the rows of that SQL run in
DuckDB over the same tables."""

import pytest

from tessera.plans import (checks, checks_sql, feeds, feeds_sql, gold, gold_sql,
                           loads, reports, reports_sql, silver,
                           silver_sql)
from tests.compare import assert_same_rows, data_dir


def pairs(module, sql_module):
    out = []
    for attr in dir(sql_module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            if hasattr(module, name):
                out.append((name, getattr(module, name), getattr(sql_module, attr)))
    return out


CORE = (pairs(silver, silver_sql) + pairs(gold, gold_sql) + pairs(checks, checks_sql)
        + pairs(reports, reports_sql) + pairs(feeds, feeds_sql))

ORDERED = {"profile_country_mapping"}

# Physical operators that would mean rows are evaluated in Python.
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def assert_runs_in_the_jvm(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan], plan


@pytest.mark.parametrize("name,job,sql", CORE, ids=[p[0] for p in CORE])
def test_odd_rows(spark, name, job, sql):
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), folder, sql, ordered=name in ORDERED)
