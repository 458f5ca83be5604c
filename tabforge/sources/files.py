"""Readers and sinks for files, catalog tables and JDBC databases.

All readers accept an explicit schema so large inputs skip inference; paths
can be any Hadoop URI (``file://``, ``s3a://``, ``hdfs://``) and folders are
read recursively with an optional file-name glob.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under folder ``base``; selecting
    ``columns`` here lets the scan read only those columns."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True,
             infer: bool = False, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """CSV with a header and inferred types, or a declared schema (faster)."""
    r = (spark.read.option("header", header).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", infer)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    return r.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema, glob: str | None = None) -> DataFrame:
    """JSON Lines with a declared schema."""
    r = spark.read.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema, glob: str | None = None) -> DataFrame:
    """XML files, one row per element named ``row_tag``, with a declared schema."""
    r = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False).schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path)


def read_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Text files, one row per line in column ``value``."""
    r = spark.read
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.text(path)


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file in a folder, merging their schemas."""
    return spark.read.option("mergeSchema", True).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header; ``mode`` is 'overwrite' or 'errorifexists'. Leading
    and trailing spaces of values are kept (Spark's writer trims them by
    default)."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row and line: unambiguous even when text holds tabs."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode(mode).text(path)


def save_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace catalog table ``name`` by ``df``, stored in the new folder ``location``,
    and return the table as read back.

    The rows are written first, and only then does the table point to them: a write that
    fails leaves the earlier table as it was, and those who read it can go on.
    """
    spark = df.sparkSession
    df.write.parquet(location)
    written = spark.read.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == written.dtypes:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, column: str, location: str) -> None:
    """Replace those partitions of catalog table ``name`` that ``df`` has rows for; the others stay.

    The rows are written to the new folder ``location`` first, and only then does the table
    point to them, one value of ``column`` after the other. A write that fails leaves the table
    as it was. A missing table is created. ``column`` must be text without nulls.
    """
    spark = df.sparkSession
    df.hint("rebalance", column).write.partitionBy(column).parquet(location)
    if not spark.catalog.tableExists(name):
        fields = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
        spark.sql(f"CREATE TABLE `{name}` ({fields}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{location}-table'")
    folders = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(location) \
        .select(F.regexp_extract("path", rf"^(.*/{column}=([^/]*))/[^/]*$", 1).alias("folder")).distinct().collect()
    for (folder,) in folders:
        value = unquote(folder.rsplit("=", 1)[1]).replace("'", "\\'")
        spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS PARTITION (`{column}` = '{value}') LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE `{name}` PARTITION (`{column}` = '{value}') SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def create_table_like(df: DataFrame, name: str, location: str) -> None:
    """Create (or replace) an empty table with ``df``'s column names and types."""
    save_table(df.limit(0), name, location)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows to an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(name)
    df.select(*target.columns).write.insertInto(name)
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table or query result. Give ``partition_column`` with bounds
    to read a large table in parallel ranges."""
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if query is not None:
        r = r.option("query", query)
    else:
        r = r.option("dbtable", table)
        if partition_column:
            r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Replace ('overwrite') or extend ('append') a database table; the table is
    created from the frame's schema when missing."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
