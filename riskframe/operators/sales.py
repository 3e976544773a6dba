"""Order line cleaning and revenue aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, try_divide

from riskframe.folders import materialize
from riskframe.functions.arrays import first_matching_label
from riskframe.functions.numbers import sum_or_zero
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import SplitWindow


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep order lines with a product and an amount, and add a 64-bit ``revenue`` column.

    Whitespace-only product names and zero values are kept.
    """
    valid_sales = sales.filter((col("product") != "") & col("amount").isNotNull())
    return valid_sales.withColumn(
        "revenue", col("amount").cast("long") * col("quantity")
    )


def get_rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the order lines that ``clean_sales`` drops, with the rejection ``reason``."""
    return sales.withColumn("reason", _rejection_reason()).dropna(subset=["reason"])


def compute_total_revenue(order_lines: DataFrame) -> DataFrame:
    """Return one row with the count and total revenue of cleaned order lines, both 0 for empty input."""
    return order_lines.agg(
        count("*").alias("loaded"), sum_or_zero("revenue").alias("total_revenue")
    )


def rank_products_by_revenue(order_lines: DataFrame) -> DataFrame:
    """Return each product's totals, revenue rank and share of total revenue. Ties get the same rank."""
    totals = order_lines.groupBy("product").agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero("revenue").alias("revenue"),
    )
    products = materialize(totals, "product-totals")
    ranks = SplitWindow.fit(products, [], [-col("revenue")]).preceding(
        products.groupBy("revenue").count(), sums={"ahead": col("count")}
    )
    return lookup_join(products, ranks, ["revenue"]).select(
        *products.columns,
        (col("ahead") + 1).alias("revenue_rank"),
        try_divide("revenue", products.select(F.sum("revenue")).scalar()).alias(
            "revenue_share"
        ),
    )


def _rejection_reason() -> Column:
    product = col("product")
    return first_matching_label(
        {
            "no product": product.isNull() | (product == ""),
            "no amount": isnull("amount"),
        }
    )
