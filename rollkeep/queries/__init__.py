"""Predefined jobs over a bucket of Windows host telemetry, each a function of ``(spark, bucket_path)``.

Jobs never modify the bucket: their output goes to a new directory under ``spark.checkpoint.dir``.
Jobs with persistent tables accept an ``output`` directory instead, and resume from its existing state.
Unless a docstring says otherwise, "thinned" means each host's latest samples per minute,
"recent" means within 29 days before ``now``, and bins are 10 minutes wide.

The files in ``sql`` contain equivalent DuckDB queries, and the tests compare the results of the two.
"""

import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_MODULES = (
    "runs",
    "samples",
    "rollups",
    "storage",
    "audits",
    "writes",
    "insights",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined jobs, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return each query's reference SQL, with ``{{name}}`` placeholders expanded from shared files.

    The SQL reads from views named after the bucket's tables.
    """
    sql_dir = resources.files(__name__) / "sql"

    def read_shared_sql(placeholder: re.Match[str]) -> str:
        return (sql_dir / "shared" / f"{placeholder[1]}.sql").read_text(
            encoding="utf-8"
        )

    return {
        file.name.removesuffix(".sql"): re.sub(
            r"\{\{(\w+)\}\}", read_shared_sql, file.read_text(encoding="utf-8")
        )
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
