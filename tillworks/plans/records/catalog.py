"""SQL views over the catalog export folders."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.catalog import ExportedCatalog
from tillworks.operators.parsing import split_lines_lenient
from tillworks.schemas import CATALOG_FOLDERS, EXPORT_SCHEMAS
from tillworks.sources.lines import read_export

PRODUCT_LISTING_SQL = """
    SELECT p.product_id, c.category_id, c.category_name, d.department_id, d.department_name
    FROM products p
    LEFT JOIN categories c ON c.category_id = p.product_category_id
    LEFT JOIN departments d ON d.department_id = c.category_department_id
"""


def catalog_sql_views(
    spark: SparkSession, source: str, sql: str = PRODUCT_LISTING_SQL
) -> DataFrame:
    """Register the exported `departments`, `categories` and `products` as temp views and run `sql`.

    Existing views with those names are replaced. The default query left-joins products to
    categories and departments, so duplicate IDs cause join fan-out.
    """
    catalog = ExportedCatalog.read(spark, source)
    for name in CATALOG_FOLDERS:
        getattr(catalog, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def categories_loose_fields(spark: SparkSession, source: str) -> DataFrame:
    """Leniently split exported category lines into strings, taking the name from the line's end."""
    return split_lines_lenient(
        read_export(spark, source, "categories"), EXPORT_SCHEMAS["categories"].names
    )
