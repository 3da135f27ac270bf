"""Registry of all jobs and live tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from handmill.streaming.activity import AssembledHands, HourlyActivity, PlaySessions
from handmill.streaming.ingest import AcceptedEvents, DistinctEvents, RawEvents
from handmill.streaming.live_table import LiveTable
from handmill.streaming.players import HandSettlement, PlayerStyles

_PACKAGES = (
    "sources",
    "models",
    "quality",
    "plans",
    "logs",
    "analytics",
    "network",
    "learning",
    "streaming",
)


def _discover_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"handmill.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


# A job is a public function in a `jobs` module that takes a SparkSession and a data directory.
JOBS = {
    name: job for package in _PACKAGES for name, job in _discover_jobs(package).items()
}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    table_cls.name: table_cls
    for table_cls in (
        RawEvents,
        DistinctEvents,
        AcceptedEvents,
        AssembledHands,
        HourlyActivity,
        PlaySessions,
        PlayerStyles,
        HandSettlement,
    )
}
