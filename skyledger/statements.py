"""Reference implementations of the queries in DuckDB SQL, over the tables of a data directory.

Each package stores its statements in its ``sql`` directory. They favour clarity over performance,
and the tests assert that the Spark queries return the same results.
"""

from importlib.resources import files

# CTEs available to every statement. Each may reference the base tables and any preceding CTE.
SHARED_CTES = (
    ("skyledger.operators", "timed_flights"),
    ("skyledger.operators", "curated"),
    ("skyledger.operators", "current_flights"),
)


def read_sql_file(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from a package."""
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query so that it can be executed."""
    ctes = ",\n".join(
        f"{name} AS (\n{read_sql_file(package, name)})" for package, name in SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def load_statement(package: str, name: str) -> str:
    """Load a package's SQL statement with the shared CTEs prepended."""
    return with_shared_ctes(read_sql_file(package, name))
