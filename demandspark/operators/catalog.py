"""Catalogue lookups: category labels, primary sub-category and SKU tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import safe_div, title_label


def category_labels(mapping: DataFrame) -> DataFrame:
    """Distinct (country_code lower-cased, sku, category as a title label)."""
    return mapping.select(F.lower("country_code").alias("country_code"), "sku",
                          title_label(F.col("category")).alias("category")).distinct()


def skus_in_category(mapping: DataFrame, category: str) -> DataFrame:
    """(country_code, sku) pairs that carry the label ``category``."""
    return category_labels(mapping).where(F.col("category") == category).select("country_code", "sku").distinct()


def attach_category(facts: DataFrame, mapping: DataFrame, default: str = "Not Defined") -> DataFrame:
    """Left join of the label on (country_code, sku); no label becomes ``default``.
    A SKU with several labels gives one row per label."""
    labels = category_labels(mapping)
    return facts.join(labels, ["country_code", "sku"], "left") \
        .withColumn("category", F.coalesce(F.col("category"), F.lit(default)))


def primary_subcategory(links: DataFrame, markets=("ae", "sa")) -> DataFrame:
    """Per (country_code, sku): the sub-category name of the active catalogue
    link with the lowest id; a missing name becomes '-'."""
    return (links.where((F.col("is_active") == 1) & F.col("country_code").isin(*markets))
            .groupBy("country_code", "sku")
            .agg(F.coalesce(F.min_by("en_name", "id_product_category"), F.lit("-")).alias("sub_category")))


def sku_tiers(base: DataFrame, top: float = 0.8, mid: float = 0.9) -> DataFrame:
    """Label SKUs top, mid or bottom by their cumulative share of units per country.

    The cumulative share of a SKU is the sum over all SKUs selling at least as
    much, so tied SKUs share one value.  It depends only on the SKU's sales
    value: SKUs are summed first, then grouped by (country, sales) so the
    ordered window runs over distinct sales values rather than over every
    SKU of a country, and the result is joined back by value.
    """
    sales = base.groupBy("country_code", "sku").agg(F.sum("units_sold").alias("sales"))
    levels = sales.groupBy("country_code", "sales").agg(F.sum("sales").alias("_level"))
    w_cum = Window.partitionBy("country_code").orderBy(F.col("sales").desc())
    w_all = Window.partitionBy("country_code")
    share = levels.select("country_code", "sales", safe_div(F.sum("_level").over(w_cum),
                                                           F.sum("_level").over(w_all)).alias("_share"))
    tier = F.when(F.col("_share") <= top, "top").when(F.col("_share") <= mid, "mid").otherwise("bottom")
    return sales.join(share, ["country_code", "sales"], "left").select(
        "country_code", "sku", F.col("sales").cast("bigint").alias("sales"), tier.alias("sku_tier"))
