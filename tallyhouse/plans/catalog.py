"""Shop catalog reports and snapshot sections over ``shop_products`` and ``shop_users``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import catalog as ops
from tallyhouse.plans.publish import publish_tables
from tallyhouse.session import scratch_dir
from tallyhouse.sources import snapshot
from tallyhouse.tables import TableSource


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    return ops.listing(TableSource(spark, root).shop_products)


def catalog_admission(spark: SparkSession, root: str, categories: DataFrame) -> DataFrame:
    """Products of the catalog checked as submissions against a category table."""
    return ops.admit_products(TableSource(spark, root).shop_products, categories)


def category_cascade_delete(spark: SparkSession, root: str, keys: DataFrame, output: str | None = None) -> DataFrame:
    """Products left after deleting categories and all their products; publishes the remaining category table."""
    products = TableSource(spark, root).shop_products
    categories, kept = ops.delete_categories(ops.categories_from_products(products), products, keys)
    publish_tables(spark, "catalog_categories", {"categories": categories}, output)
    return kept.select("id", "category_id")


def snapshot_json_export(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Publishes the products section of the shop snapshot and returns the written records."""
    snapshot_root = snapshot_root or scratch_dir(spark, "shop-snapshot")
    snapshot.write_section(snapshot.product_records(TableSource(spark, root).shop_products), snapshot_root, "products")
    return snapshot.read_section(spark, snapshot_root, "products", snapshot.PRODUCT_RECORD).drop("category_id")


def snapshot_json_load(spark: SparkSession, documents_path: str) -> DataFrame:
    return snapshot.load_user_documents(spark, documents_path)
