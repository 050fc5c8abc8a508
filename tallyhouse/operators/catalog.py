"""Shop catalog: store listing, product admission and category deletes.

Products are ``(id, name, price, stock, category_id, description, metadata,
created_at, updated_at)``.  The shop data carries category ids only, so an id
stands for its category wherever a name would be shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing(products: DataFrame) -> DataFrame:
    """Each product with a 'No description' fallback and an in-stock flag."""
    described = F.when(F.coalesce(F.col("description"), F.lit("")) != "", F.col("description")).otherwise(F.lit("No description"))
    return products.select(
        "id", "name", "price", "category_id", described.alias("description_text"), (F.col("stock") > 0).alias("in_stock")
    )


def admit_products(submissions: DataFrame, categories: DataFrame) -> DataFrame:
    """Admits products with a known category and positive stock; others get a reason."""
    known = categories.select(F.col("id").alias("category_id")).distinct().withColumn("_known", F.lit(True))
    checked = submissions.join(known, "category_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_category")).when(
        ~F.coalesce(F.col("stock") > 0, F.lit(False)), F.lit("stock_not_positive")
    )
    return checked.select("id", "name", "category_id", "stock", reason.isNull().alias("admitted"), reason.alias("reject_reason"))


def delete_categories(categories: DataFrame, products: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(categories, products) without the listed categories and all of their products.

    Products go whether or not their category row still exists.
    """
    k = keys.select(F.col("category_id")).distinct()
    kept_categories = categories.join(k.withColumnRenamed("category_id", "id"), "id", "left_anti")
    kept_products = products.join(k, "category_id", "left_anti")
    return kept_categories, kept_products


def categories_from_products(products: DataFrame) -> DataFrame:
    """A category table holding each category id the products use."""
    return products.select(F.col("category_id").alias("id")).distinct()
