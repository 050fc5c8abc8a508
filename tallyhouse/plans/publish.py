"""Publishing job outputs without deleting earlier ones.

Every run of a job writes its tables into a new run folder and then records
that folder in a small ``_CURRENT`` file of the job.  Readers follow the
pointer, so a rerun replaces what readers see in one step, a failed run is
never half-visible, and nothing written earlier is removed by the library.

Outputs live under the ``tallyhouse.output.dir`` setting, or else under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import checkpoint_root

OUTPUT_KEY = "tallyhouse.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_KEY, None)
    return (root or f"{checkpoint_root(spark)}/tallyhouse-output").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a one-line file in place; the single write is the publishing step."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class JobRun:
    """One run of a job: a fresh folder for its tables, published at the end."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job_dir = f"{(root or output_root(spark))}/{job}"
        self.run_id = uuid.uuid4().hex[:16]
        self.run_dir = f"{self.job_dir}/run-{self.run_id}"

    def path(self, table: str) -> str:
        return f"{self.run_dir}/{table}"

    def write(self, df: DataFrame, table: str, fmt: str = "parquet", **options) -> str:
        path = self.path(table)
        df.write.format(fmt).options(**options).mode("errorifexists").save(path)
        return path

    def read(self, table: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(table))

    def publish(self) -> None:
        _write_text(self.spark, f"{self.job_dir}/_CURRENT", self.run_dir)


def current_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str | None:
    return _read_text(spark, f"{(root or output_root(spark))}/{job}/_CURRENT")


def read_published(spark: SparkSession, job: str, table: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    run_dir = current_run_dir(spark, job, root)
    if run_dir is None:
        raise FileNotFoundError(f"job {job} has not published yet")
    return spark.read.format(fmt).load(f"{run_dir}/{table}")


def publish_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame], output: str | None = None) -> JobRun:
    """Writes a query's side tables (rejects, quarantines, maintained tables) as one published run."""
    run = JobRun(spark, job, output)
    for name, df in tables.items():
        run.write(df, name)
    run.publish()
    return run
