"""Jobs over a growing log that go on from where their last run stopped.

Every run records the last event it applied and the files it saw.  The next run reads later events only, as long as the
log's earlier part is the same: recorded files are unchanged, and new ones hold no event from before that point.
Otherwise the log's past has changed and the job starts anew.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.publish import JobRun, current_run_dir


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Names, sizes and times of the files under ``path``; their content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


@dataclass
class Progress:
    """The folders of a job's runs so far, oldest first, and the last event applied; ``last`` is None at the start."""

    runs: list[str] = field(default_factory=list)
    last: int | None = None

    def later(self, log: DataFrame, order: str, until: int | None = None) -> DataFrame:
        """The events of ``log`` after the last applied one, up to ``until``."""
        if self.last is not None:
            log = log.filter(F.col(order) > self.last)
        return log if until is None else log.filter(F.col(order) <= until)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A table that every run adds rows to."""
        return spark.read.parquet(*[f"{run}/{table}" for run in self.runs])

    def latest(self, spark: SparkSession, table: str) -> DataFrame:
        """A table that every run writes whole."""
        return spark.read.parquet(f"{self.runs[-1]}/{table}")


def begin(spark: SparkSession, job: str, log: str, order: str, fixed: list[str], output: str | None = None) -> tuple[Progress, JobRun]:
    """The progress of ``job`` over the log at path ``log``, and its next run.

    ``fixed`` are paths of tables that the job starts from; a change of these starts it anew.
    """
    folder = current_run_dir(spark, job, output)
    run = JobRun(spark, job, output)
    log_files = _files(spark, log)
    start_files = _files(spark, fixed[0]) if fixed else log_files.limit(0)
    for path in fixed[1:]:
        start_files = start_files.unionByName(_files(spark, path))
    run.write(log_files, "log_files")
    run.write(start_files, "start_files")
    if folder is None:
        return Progress(), run
    point = spark.read.parquet(f"{folder}/progress").first()
    now, seen = run.read("log_files"), spark.read.parquet(f"{folder}/log_files")
    start, before = run.read("start_files"), spark.read.parquet(f"{folder}/start_files")
    if not seen.exceptAll(now).unionAll(before.exceptAll(start)).unionAll(start.exceptAll(before)).isEmpty():
        return Progress(), run
    new = [r.path for r in now.exceptAll(seen).collect()]
    if new and not spark.read.parquet(*new).filter(F.col(order) <= point["last"]).isEmpty():
        return Progress(), run
    return Progress(point["runs"], point["last"]), run


def finish(before: Progress, run: JobRun, last: int | None) -> Progress:
    """Publishes ``run`` as the job's latest, with ``last`` as the last event applied."""
    after = Progress([*before.runs, run.run_dir], last)
    run.write(run.spark.createDataFrame([(after.runs, last)], "runs array<string>, last long").coalesce(1), "progress")
    run.publish()
    return after
