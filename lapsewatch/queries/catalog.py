"""Registry of built-in queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewatch.queries import (
    activity,
    campaigns,
    engagement,
    estimates,
    ingestion,
    learning,
    outreach,
    scores,
    streams,
    text_runs,
    trends,
    validation,
)

TOPICS = (
    text_runs,
    ingestion,
    activity,
    scores,
    trends,
    outreach,
    campaigns,
    validation,
    engagement,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic module by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
