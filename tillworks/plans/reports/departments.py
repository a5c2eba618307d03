"""Department assortment and sales reports.

Sales with no match in the product -> category -> department hierarchy are grouped under a null
department, so the reports reconcile with total sales unless stated otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from tillworks.functions.dates import to_year_month
from tillworks.functions.money import total
from tillworks.operators.catalog import Catalog, ExportedCatalog, sales_by_product
from tillworks.operators.joins import lookup_join
from tillworks.operators.parsing import parse_lines
from tillworks.operators.ranking import top_n_per_group
from tillworks.schemas import EXPORT_SCHEMAS
from tillworks.sources.lines import read_export
from tillworks.sources.tables import TableSource, read_table


def department_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute each department's category record count and total sales from an export root.

    Rows are sorted by department ID, nulls first. Departments with no sales have a null total.
    """
    product_sales = sales_by_product(read_export(spark, source, "order_items"))
    return (
        ExportedCatalog.read(spark, source)
        .summary(product_sales)
        .orderBy("department_id")
    )


def sales_per_department(spark: SparkSession, source: str) -> DataFrame:
    """Compute total sales from an export root for each department that has order items."""
    product_sales = sales_by_product(read_export(spark, source, "order_items"))
    catalog = ExportedCatalog.read(spark, source)
    return catalog.sales_by_department(product_sales).orderBy("department_id")


def categories_per_department(spark: SparkSession, source: str) -> DataFrame:
    """Count exported category records per department ID, including IDs missing from the catalog."""
    lines = read_export(spark, source, "categories")
    categories = parse_lines(lines, EXPORT_SCHEMAS["categories"])
    counts = categories.groupBy("category_department_id").agg(
        F.count("*").alias("category_num")
    )
    return counts.orderBy("category_department_id")


def monthly_department_sales(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute item counts and sales per month and department.

    The month is null for items whose order is missing or has no date.
    """
    items = read_table(
        spark, source, "order_items", "order_id", "product_id", "subtotal"
    )
    orders = read_table(spark, source, "orders", "order_id", "order_date")
    order_months = orders.select(
        "order_id", to_year_month("order_date").alias("order_month")
    )
    return (
        Catalog.read(spark, source)
        .place(lookup_join(items, order_months, "order_id"), origin=items)
        .groupBy("order_month", "department_id")
        .agg(F.count("*").alias("item_num"), total("subtotal").alias("total_sales"))
    )


def department_category_subtotals(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Roll up item counts and sales by category, with department subtotals and a grand total."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'total' END"
    )
    measures = [
        F.sum("item_num").alias("item_num"),
        total("total_sales").alias("total_sales"),
    ]
    sales = _aggregate_product_sales(spark, source)
    sales_rollup = sales.rollup("department_id", "category_id").agg(
        level.alias("level"), *measures
    )
    # A rollup of empty input has no grand total row, so add a zero row to guarantee one.
    zero_total = spark.sql("SELECT 'total' AS level, 0L AS item_num")
    return (
        sales_rollup.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "department_id", "category_id")
        .agg(*measures)
    )


def department_assortment(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count each catalog department's categories and products, and how many of them have sales."""
    catalog = Catalog.read(spark, source)
    sold_products = read_table(spark, source, "order_items", "product_id").distinct()
    counts_by_category = (
        catalog.products.join(
            sold_products.withColumn("sold", lit(True)), "product_id", "left"
        )
        .groupBy("category_id")
        .agg(F.count("*").alias("products"), F.count("sold").alias("sold_products"))
    )
    counts_by_department = (
        catalog.categories.join(counts_by_category, "category_id", "left")
        .groupBy("department_id")
        .agg(
            F.count("*").alias("category_num"),
            count_if(col("sold_products") > 0).alias("sold_category_num"),
            F.sum("products").alias("product_num"),
            F.sum("sold_products").alias("sold_product_num"),
        )
    )
    return catalog.departments.join(
        counts_by_department, "department_id", "left"
    ).fillna(0)


def top_products_per_department(
    spark: SparkSession, source: TableSource, count: int = 10
) -> DataFrame:
    """Return each catalog department's top `count` products by sales; the lowest ID wins ties."""
    sales = (
        _aggregate_product_sales(spark, source, "product_name")
        .filter("department_id IS NOT NULL")
        .select("department_id", "product_id", "product_name", "total_sales")
    )
    return top_n_per_group(
        sales, "department_id", count, desc("total_sales"), "product_id"
    )


def _aggregate_product_sales(
    spark: SparkSession, source: TableSource, *product_columns: str
) -> DataFrame:
    """Pre-aggregate order items to one row per product, then join the result to the catalog."""
    items = read_table(spark, source, "order_items", "product_id", "subtotal")
    sales = items.groupBy("product_id").agg(
        F.count("*").alias("item_num"), total("subtotal").alias("total_sales")
    )
    return Catalog.read(spark, source, *product_columns).place(sales, origin=items)
