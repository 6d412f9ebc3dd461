"""Test that every query with a SQL equivalent returns the same result as that SQL."""

from importlib.resources import files

import pytest

from skyledger.cli import discover_queries
from skyledger.statements import load_statement
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (package, query)
    for name, query in discover_queries().items()
    for package in [query.__module__.rpartition(".")[0]]
    if files(package).joinpath("sql", f"{name}.sql").is_file()
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, configure, request, name, folder):
    # Results must be in UTC regardless of the session time zone.
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    package, query = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, load_statement(package, name))
