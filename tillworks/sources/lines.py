"""Text readers that return one row per line: `file_name` and `value` (without the line ending)."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, locate, replace, substr, url_decode, when

from tillworks.schemas import (
    CATALOG_FOLDERS,
    EXPORT_SCHEMAS,
    FOLDER_LINE_SCHEMA,
    LINE_SCHEMA,
)
from tillworks.sources.archive import is_archived, read_archived
from tillworks.storage.paths import join_path, find_common_folder, list_subfolders

LineSource = str | Sequence[str]

# Maps each feed to its archive table. All catalog folders share one table.
CATALOG_LINES = "catalog_files"
LINE_TABLES = {
    **dict.fromkeys(CATALOG_FOLDERS, CATALOG_LINES),
    "orders": "order_files",
    "order_items": "order_item_files",
    "logs": "user_logs",
}


def read_text(spark: SparkSession, paths: LineSource) -> DataFrame:
    """Read lines from UTF-8 files or folders recursively, skipping markers such as `_SUCCESS`."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return with_file_name(
        spark.read.text(path_list, recursiveFileLookup=True), path_list
    )


def with_file_name(text_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add `file_name`: each line's file path, relative to the common ancestor folder of `paths`.

    Files with the same name in different subfolders stay distinct and sort by subfolder first.
    """
    base = urlsplit(find_common_folder(text_df.sparkSession, paths))
    file_path = col("_metadata.file_path")
    prefix = join_path(base.path, "")
    path_offset = len(f"{base.scheme}://{base.netloc}" if base.netloc else base.scheme)
    relative_path = substr(
        file_path, locate(prefix, file_path, path_offset + 1) + len(prefix)
    )
    # Spark reports the path percent-encoded.
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    file_name = when(relative_path.contains("%"), decoded_path).otherwise(relative_path)
    return text_df.select(file_name.alias("file_name"), "value")


def read_lines(spark: SparkSession, source: LineSource, feed: str) -> DataFrame:
    """Read a feed's lines. `source` is one or more files or folders, or an archive."""
    table = LINE_TABLES[feed]
    if not (isinstance(source, str) and is_archived(spark, source, table)):
        return read_text(spark, source)
    if table != CATALOG_LINES:
        return read_archived(spark, source, table, LINE_SCHEMA)
    catalog_df = read_archived(spark, source, table, FOLDER_LINE_SCHEMA)
    return catalog_df.filter(col("folder") == feed).drop("folder")


def read_export(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read the lines of one export folder. `root` is the export root or an archive."""
    return read_lines(spark, resolve_export_source(spark, root, folder), folder)


def resolve_export_source(spark: SparkSession, root: str, folder: str) -> str:
    """Return `root` if it is an archive containing the export, otherwise `<root>/<folder>`."""
    return (
        root
        if is_archived(spark, root, LINE_TABLES[folder])
        else join_path(root, folder)
    )


def list_export_tables(spark: SparkSession, root: str) -> list[str]:
    """List the tables under an export root, skipping folders with no known schema."""
    folders = list_subfolders(spark, root)
    tables = [
        t
        for t in EXPORT_SCHEMAS
        if t in folders or is_archived(spark, root, LINE_TABLES[t])
    ]
    if not tables:
        raise FileNotFoundError(
            f"{root} has none of the folders {', '.join(EXPORT_SCHEMAS)}"
        )
    return tables


def read_all_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines under an export root with a `folder` column, even if the schema is unknown."""
    tables = list_export_tables(spark, root)
    if any(is_archived(spark, root, LINE_TABLES[table]) for table in tables):
        folder_dfs = {
            t: read_lines(spark, root, t) for t in tables if t not in CATALOG_FOLDERS
        }
    else:
        folder_dfs = {
            name: read_text(spark, join_path(root, name))
            for name in list_subfolders(spark, root)
        }
    dfs = [df.select(lit(name).alias("folder"), "*") for name, df in folder_dfs.items()]
    if is_archived(spark, root, CATALOG_LINES):
        dfs.append(read_archived(spark, root, CATALOG_LINES, FOLDER_LINE_SCHEMA))
    return reduce(DataFrame.unionByName, dfs)
