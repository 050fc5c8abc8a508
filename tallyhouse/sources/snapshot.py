"""Shop snapshot documents: users, categories, products and orders.

Two layouts are read and written:

* *documents*: JSON files each holding one object whose sections map an id
  (or, for users, the username) to a record, e.g. ``{"users": {name: {...}}}``.
  Documents are written in many files, each holding a bounded share of the
  records, so no file and no task holds a whole section.
* *sections*: one JSON Lines dataset per section.  Writing a section
  publishes a new version of that section only; the other sections stay.

Decimals are written as plain text with their two decimals, timestamps as
ISO-8601 with a ``+00:00`` offset, NULL fields are left out.  Password data
is never loaded or written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_instant
from tallyhouse.plans.publish import JobRun, current_run_dir
from tallyhouse.session import session_time_zone

ROLES = ["admin", "customer", "support", "fulfillment"]
USER_DOCUMENT = (
    "users map<string, struct<id: string, full_name: string, active: boolean, role: string, "
    "shipping_address: string, failed_attempts: int, locked_until: string>>"
)
USER_RECORD = (
    "username string, id string, full_name string, active boolean, role string, shipping_address string, "
    "failed_attempts int, locked_until string"
)
CATEGORY_RECORD = "id string, name string"
PRODUCT_RECORD = (
    "id string, name string, price_text string, stock bigint, category_id string, description string, "
    "metadata map<string,string>, created_text string, updated_text string"
)
ORDER_RECORD = (
    "id string, created_seq bigint, created_text string, user_id string, method string, reference string, status string, "
    "subtotal_text string, items array<struct<product_id: string, quantity: bigint, price_text: string>>"
)


def _iso(spark: SparkSession, col: str) -> Column:
    return iso_instant(col, session_time_zone(spark))


def user_records(users: DataFrame) -> DataFrame:
    """User rows shaped as snapshot records (no password data)."""
    spark = users.sparkSession
    return users.select(
        "username",
        F.struct(
            "id",
            "full_name",
            "active",
            "role",
            "shipping_address",
            "failed_attempts",
            _iso(spark, "locked_until").alias("locked_until"),
        ).alias("record"),
    )


def user_documents(users: DataFrame, files: int) -> DataFrame:
    """One ``{"users": {...}}`` document per file bucket, as JSON text."""
    records = user_records(users).withColumn("_file", F.pmod(F.xxhash64("username"), F.lit(files)))
    docs = records.groupBy("_file").agg(F.map_from_entries(F.collect_list(F.struct("username", "record"))).alias("users"))
    return docs.select(F.to_json(F.struct("users")).alias("value"), "_file")


RECORDS_PER_DOCUMENT = 50_000


def write_user_documents(users: DataFrame, path: str, files: int | None = None) -> None:
    """Writes users as documents; by default each document holds about RECORDS_PER_DOCUMENT users."""
    files = files or max(1, -(-users.count() // RECORDS_PER_DOCUMENT))
    user_documents(users, files).repartition(files, "_file").select("value").write.mode("errorifexists").text(path)


def load_user_documents(spark: SparkSession, path: str, one_per_file: bool = False) -> DataFrame:
    """Users from snapshot documents, with defaults for absent optional fields.

    Documents are read one per line; ``one_per_file`` reads files that each
    hold a single (possibly pretty-printed) document.
    """
    docs = spark.read.schema(USER_DOCUMENT).option("multiLine", str(one_per_file).lower()).json(path)
    return _users(docs.select(F.explode("users").alias("username", "u")).select("username", "u.*"))


def _users(records: DataFrame) -> DataFrame:
    """Typed users with defaults for absent optional fields."""
    return records.select(
        "username",
        "id",
        "full_name",
        F.coalesce("active", F.lit(True)).alias("active"),
        F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise(F.lit("customer")).alias("role"),
        "shipping_address",
        F.coalesce("failed_attempts", F.lit(0)).cast("int").alias("failed_attempts"),
        F.col("locked_until").try_cast("timestamp").alias("locked_until"),
    )


def _metadata_map(col: str) -> Column:
    """Key/value pairs as a map; a repeated key keeps its later pair."""
    pairs = F.filter(F.col(col), lambda e: e["key"].isNotNull())
    later = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    return F.map_from_entries(F.transform(later, lambda e: F.struct(e["key"], e["value"])))


def product_records(products: DataFrame) -> DataFrame:
    spark = products.sparkSession
    return products.select(
        "id",
        "name",
        F.col("price").cast("string").alias("price_text"),
        "stock",
        "category_id",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        _metadata_map("metadata").alias("metadata"),
        _iso(spark, "created_at").alias("created_text"),
        _iso(spark, "updated_at").alias("updated_text"),
    )


def order_records(orders: DataFrame) -> DataFrame:
    """Orders with their nested lines shaped as snapshot records."""
    return orders.select(
        F.col("order_id").alias("id"),
        F.col("seq").alias("created_seq"),
        _iso(orders.sparkSession, "ts").alias("created_text"),
        "user_id",
        "method",
        "reference",
        F.col("final_status").alias("status"),
        F.col("subtotal").cast("string").alias("subtotal_text"),
        F.transform(
            "items",
            lambda line: F.struct(line["product_id"].alias("product_id"), line["quantity"].alias("quantity"), line["price"].cast("string").alias("price_text")),
        ).alias("items"),
    )


def load_users(spark: SparkSession, snapshot_root: str) -> DataFrame:
    return _users(read_section(spark, snapshot_root, "users", USER_RECORD))


def load_categories(spark: SparkSession, snapshot_root: str) -> DataFrame:
    return read_section(spark, snapshot_root, "categories", CATEGORY_RECORD)


def load_products(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The products section as a typed table."""
    records = read_section(spark, snapshot_root, "products", PRODUCT_RECORD)
    return records.select(
        "id",
        "name",
        F.col("price_text").cast("decimal(18,2)").alias("price"),
        "stock",
        "category_id",
        "description",
        "metadata",
        F.col("created_text").cast("timestamp").alias("created_at"),
        F.col("updated_text").cast("timestamp").alias("updated_at"),
    )


def load_orders(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The orders section as a typed table, one row per order with its lines in cart order."""
    return read_section(spark, snapshot_root, "orders", ORDER_RECORD).select(
        "created_seq",
        F.col("id").alias("order_id"),
        "user_id",
        F.col("reference").alias("payment_reference"),
        "status",
        F.transform("items", lambda i: F.struct(i["product_id"].alias("product_id"), i["quantity"].alias("quantity"))).alias("items"),
        F.col("subtotal_text").cast("decimal(38,2)").alias("subtotal"),
        F.col("created_text").cast("timestamp").alias("created_at"),
    )


def write_section(records: DataFrame, snapshot_root: str, section: str) -> str:
    """Publishes a new version of one section; other sections are untouched."""
    run = JobRun(records.sparkSession, section, snapshot_root)
    records.write.mode("errorifexists").json(run.path("records"))
    run.publish()
    return run.path("records")


def read_section(spark: SparkSession, snapshot_root: str, section: str, schema: str) -> DataFrame:
    run_dir = current_run_dir(spark, section, snapshot_root)
    if run_dir is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{run_dir}/records")
