"""Job registry and lookup of the SQL queries that define job results."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "panelrisk.plans.intake.jobs",
    "panelrisk.plans.intake.deliveries",
    "panelrisk.plans.profiling.jobs",
    "panelrisk.plans.features.statements",
    "panelrisk.plans.features.tables",
    "panelrisk.plans.features.blocks",
    "panelrisk.plans.preprocessing.jobs",
    "panelrisk.plans.sampling.jobs",
    "panelrisk.plans.modelling.boosting",
    "panelrisk.plans.modelling.searches",
    "panelrisk.plans.modelling.stored_features",
    "panelrisk.plans.modelling.pseudo_labels",
    "panelrisk.plans.modelling.networks",
    "panelrisk.plans.modelling.scoring",
    "panelrisk.plans.evaluation.jobs",
    "panelrisk.plans.blending.jobs",
    "panelrisk.streaming.jobs",
)
_PLANS_DIR = Path(__file__).parent
_registered_jobs: list[Job] = []


def job(function: Job) -> Job:
    """Register a function as a job, making it available in the CLI."""
    _registered_jobs.append(function)
    return function


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in pipeline order from intake to streaming."""
    for module in _JOB_MODULES:
        importlib.import_module(module)
    sorted_jobs = sorted(
        _registered_jobs, key=lambda job_fn: _JOB_MODULES.index(job_fn.__module__)
    )
    return {job_fn.__name__: job_fn for job_fn in sorted_jobs}


def sql_definition(job_fn: Job) -> str | None:
    """Return the DuckDB query that defines a job's result, or None if the job has no SQL equivalent.

    Queries run against views named after the tables. In a SQL file, ``{name}`` expands to the query in
    ``name.sql``, which is either another job's query or a fragment in ``shared_sql``.
    """
    path = Path(inspect.getfile(job_fn)).with_name(f"{job_fn.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    def resolve_include(placeholder: re.Match) -> str:
        [include_path] = _PLANS_DIR.glob(f"*/{placeholder[1]}.sql")
        return f"(\n{_expand_sql_includes(include_path)})"

    return re.sub(r"\{([a-z_]+)\}", resolve_include, path.read_text(encoding="utf-8"))
