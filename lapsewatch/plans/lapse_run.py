"""Entry point that runs any or all of the three text jobs in order and reports their status."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from lapsewatch.plans import text_jobs
from lapsewatch.plans.intake import JobOutput
from lapsewatch.plans.settings import Settings, SettingsError
from lapsewatch.sources.location import Location

logger = logging.getLogger(__name__)

JOBS = {"build": text_jobs.build, "update": text_jobs.update, "score": text_jobs.score}


@dataclass
class RunReport:
    """The outputs of the jobs that succeeded, and the error that stopped the run, if any."""

    jobs: list[str]
    outputs: dict[str, JobOutput] = field(default_factory=dict)
    error: Exception | None = None

    def status(self, job: str) -> str:
        if job in self.outputs:
            return "succeeded"
        return (
            f"failed: {self.error}"
            if job == self.jobs[len(self.outputs)]
            else "skipped"
        )

    def raise_on_failure(self) -> "RunReport":
        if self.error is not None:
            raise self.error
        return self


def run_jobs(
    spark: SparkSession, settings: Settings, jobs: Collection[str] = JOBS
) -> RunReport:
    """Validate the settings of all selected jobs, then run them, stopping at the first failure."""
    if unknown := [f"{job}: unknown job" for job in jobs if job not in JOBS]:
        raise SettingsError(unknown)
    text_jobs.validate_settings(spark, settings, jobs)
    report = RunReport([job for job in JOBS if job in jobs])
    for job in report.jobs:
        upstream_output = report.outputs.get(text_jobs.get_upstream_job(job, settings))
        upstream_dfs = [upstream_output.rows] if upstream_output else []
        try:
            report.outputs[job] = JOBS[job](spark, settings, *upstream_dfs)
        except Exception as error:
            logger.exception("%s failed", job)
            report.error = error
            break
        logger.info("%s succeeded", job)
    return report


def read_settings(
    spark: SparkSession, path: str | Location, **overrides: Any
) -> Settings:
    """Read settings from a TOML file on any file system that Spark can access."""
    file = Location(spark, path)
    if not file.exists():
        raise SettingsError([f"the settings file {file} does not exist"])
    return Settings.from_toml(file.read_text(), **overrides)
