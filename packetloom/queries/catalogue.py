"""Registry of built-in reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from packetloom.queries import (
    archive,
    captures,
    dashboard,
    feed,
    flows,
    models,
    network,
    streams,
    telemetry,
)

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_reports() -> dict[str, Report]:
    return discover_reports(
        dashboard, archive, network, feed, streams, captures, flows, telemetry, models
    )


def get_reference_sql(report: Report) -> str | None:
    """Return a report's DuckDB reference query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)
