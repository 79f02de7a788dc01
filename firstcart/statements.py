"""Reference SQL queries for the reports, in the DuckDB dialect.

Each report's ``NAME.sql`` is stored next to its module and is written for clarity rather than
scale. It documents the expected result, and the tests compare the report against it. For an
estimate or a model, the query instead returns the ground truth used for evaluation. Shared CTEs,
such as ``buyers``, are defined in ``definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def prepend_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a single statement that defines the shared CTEs."""
    shared_ctes = (
        files("firstcart").joinpath("definitions.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def get_report_sql(report: Callable, name: str | None = None) -> str | None:
    """Return the SQL for ``report`` with default arguments, or the query ``name`` in its package.

    Returns ``None`` if the report has no SQL equivalent.
    """
    package = report.__module__.rpartition(".")[0]
    sql_file = files(package).joinpath(f"{name or report.__name__}.sql")
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
