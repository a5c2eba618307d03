"""Join products to their categories and departments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from tillworks.functions.money import round_to_tenths
from tillworks.operators.joins import lookup_join
from tillworks.operators.parsing import parse_lines
from tillworks.schemas import CATALOG_FOLDERS, EXPORT_SCHEMAS
from tillworks.sizing import fits_broadcast
from tillworks.sources.lines import read_export
from tillworks.sources.tables import TableSource, read_table


@dataclass(frozen=True)
class Catalog:
    """Catalog tables read from the database, each with unique ids."""

    departments: DataFrame
    categories: DataFrame
    products: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, source: TableSource, *product_columns: str
    ) -> "Catalog":
        """Read the three tables, pruning products to the id columns and `product_columns`."""
        columns = {
            "departments": ("department_id", "department_name"),
            "categories": ("category_id", "department_id", "category_name"),
            "products": ("product_id", "category_id", *product_columns),
        }
        return cls(
            **{
                name: read_table(spark, source, name, *columns[name])
                for name in columns
            }
        )

    def is_small(self) -> bool:
        """Return whether all three tables can be broadcast, so `place` needs no shuffle."""
        return all(
            map(fits_broadcast, (self.products, self.categories, self.departments))
        )

    def place(self, df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
        """Add category and department columns by `product_id` without dropping or duplicating rows.

        A category's or department's id and name are null unless the join matches a row in its own
        table. A small catalog is broadcast. A large one is denormalized first, so `df` is shuffled
        once instead of three times. See `lookup_join` for `origin`.
        """
        products = self.products.withColumnRenamed("category_id", "_category")
        categories = self.categories.withColumnRenamed("department_id", "_department")
        categories = categories.withColumn("_category", col("category_id"))
        departments = self.departments.withColumn("_department", col("department_id"))
        if self.is_small():
            enriched = (
                df.join(products, "product_id", "left")
                .join(categories, "_category", "left")
                .join(departments, "_department", "left")
            )
        else:
            hierarchy = lookup_join(
                lookup_join(products, categories, "_category"),
                departments,
                "_department",
            )
            enriched = lookup_join(df, hierarchy, "product_id", origin=origin)
        return enriched.drop("_category", "_department")

    def place_in_department(
        self, df: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Apply `place` and keep only the rows that match a department."""
        return self.place(df, origin).filter("department_id IS NOT NULL")


@dataclass(frozen=True)
class ExportedCatalog:
    """Catalog tables parsed from the export folders, which may contain duplicate ids."""

    departments: DataFrame
    categories: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "ExportedCatalog":
        """Parse the three folders under an export root."""
        lines = {folder: read_export(spark, root, folder) for folder in CATALOG_FOLDERS}
        return cls(
            **{name: parse_lines(lines[name], EXPORT_SCHEMAS[name]) for name in lines}
        )

    def sales_by_department(self, product_sales: DataFrame) -> DataFrame:
        """Roll up `sales_by_product` to `total_sales` per `department_id`, rounded to one decimal.

        Sales are counted once per matching combination of product, category and department records.
        Sales that are unmatched at any level are grouped under a null department.
        """
        grouped = self._placed(product_sales).groupBy("department_id")
        return grouped.agg(round_to_tenths(F.sum("sales")).alias("total_sales"))

    def summary(self, product_sales: DataFrame) -> DataFrame:
        """Return sales and category record counts (`category_num`) per department.

        Unlike `sales_by_department`, this includes catalog departments with no sales. Sales,
        categories and departments are unioned, so one aggregation replaces two joins.
        """
        department_ids = self.departments.select("department_id").dropna()
        category_rows = self.categories.selectExpr(
            "category_department_id AS department_id", "1 AS line"
        )
        return (
            self._placed(product_sales)
            .unionByName(department_ids, allowMissingColumns=True)
            .withColumn("is_reported", lit(True))
            .unionByName(category_rows.dropna(), allowMissingColumns=True)
            .groupBy("department_id")
            .agg(
                count("line").alias("category_num"),
                round_to_tenths(F.sum("sales")).alias("total_sales"),
                bool_or("is_reported").alias("is_reported"),
            )
            .filter("is_reported")
            .drop("is_reported")
        )

    def _placed(self, product_sales: DataFrame) -> DataFrame:
        """Map sales to departments in one join, weighted by the number of join paths (`ways`)."""
        paths = _links(self.products, "product_id", "product_category_id")
        paths = _join_parents(
            paths, _links(self.categories, "category_id", "category_department_id")
        )
        paths = _join_parents(
            paths, _links(self.departments, "department_id", "department_id")
        )
        paths = paths.toDF("product_id", "department_id", "ways")
        joined = product_sales.join(paths, "product_id", "left")
        return joined.selectExpr("department_id", "sales * nvl(ways, 1) AS sales")


def sales_by_product(item_lines: DataFrame) -> DataFrame:
    """Sum parseable subtotals into `sales` per `product_id`, for batch or streaming input."""
    items = parse_lines(item_lines, EXPORT_SCHEMAS["order_items"])
    product_id = col("order_item_product_id").alias("product_id")
    return items.groupBy(product_id).agg(F.sum("order_item_subtotal").alias("sales"))


def _links(records: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Count records per (id, parent) pair, so duplicate lines cannot skew a join."""
    grouped = records.groupBy(col(key_col).alias("id"), col(parent_col).alias("parent"))
    return grouped.agg(count("*").alias("ways"))


def _join_parents(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Extend each path one level up the hierarchy, with a null `parent` if there is no match."""
    joined = lookup_join(paths, links.toDF("parent", "next", "next_ways"), "parent")
    return joined.selectExpr("id", "next AS parent", "ways * nvl(next_ways, 1) AS ways")
