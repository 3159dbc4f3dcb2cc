"""Reference SQL definitions of the reports.

A report with an exact result has a file ``sql/<function name>.sql`` in its package. The file defines
the expected result in DuckDB SQL, unoptimized for scale, and tests validate the Spark code against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def same_result_as(report: Callable) -> Callable[[Callable], Callable]:
    """Mark a job as sharing a report's reference SQL because it writes and returns the same rows."""

    def decorator(job: Callable) -> Callable:
        job.same_result_as = report
        return job

    return decorator


def get_sql_definition(report: Callable) -> str | None:
    """Return the reference SQL for ``report``, or ``None`` for approximate and model-based results."""
    report = getattr(report, "same_result_as", report)
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
