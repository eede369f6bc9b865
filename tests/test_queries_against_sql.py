"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from farpoint import plans
from tests.comparing import assert_same_rows, run_sql
from tests.frames import running


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, statement in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                yield getattr(module, name.removesuffix("_SQL").lower()), statement


SQL_STATEMENTS = dict(discover_queries_with_sql())


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running(spark, data_dir, SQL_STATEMENTS) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(data_dir, results, query):
    assert_same_rows(results[query].result(), run_sql(SQL_STATEMENTS[query], data_dir))
