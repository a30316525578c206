"""Silver and Gold tables: partitioned appends, catalog registration, replacement.

Silver is an append-only Parquet history partitioned by ``year``, ``month``
and ``day`` (kept as zero-padded text).  Gold marts are replaced whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.workspace import checkpointed
from marquee.schemas import PARTITION_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, SILVER_TABLE_COLUMNS


# Silver rows that remember the Bronze file they came from.
SILVER_WITH_SOURCE_SCHEMA = T.StructType(
    list(SILVER_SCHEMA.fields[:-3]) + [T.StructField("source_file", T.StringType())] + list(SILVER_SCHEMA.fields[-3:])
)


# Spark's folder name for a partition column without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def append_silver(rows: DataFrame, path: str, table: str | None = None) -> int:
    """Append Silver rows under their date partitions; existing files are untouched.

    Columns beyond those of Silver are written too.
    Returns the number of rows written, observed during the write itself.
    Rows are rebalanced by date before the write: each date's rows land in
    few files, and AQE splits a large date over several tasks.

    If ``table`` is registered for ``path``, it gets the columns and partitions of these rows;
    the files it has already are not looked at.
    """
    written = Observation("silver_append")
    more = [c for c in rows.columns if c not in SILVER_TABLE_COLUMNS]
    rows = rows.select(*SILVER_COLUMNS, *more, *PARTITION_COLUMNS)
    (
        rows.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("partitions"))
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    if table and rows.sparkSession.catalog.tableExists(table):
        _add_columns(rows.sparkSession, table, {f.name: f.dataType.simpleString() for f in rows.schema})
        _add_partitions(rows.sparkSession, table, written.get["partitions"])
    return int(written.get["rows"])


def _add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    known = spark.table(table).columns
    if new := [f"`{name}` {kind}" for name, kind in columns.items() if name not in known]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


def _add_partitions(spark: SparkSession, table: str, partitions: list[Row]) -> None:
    """``partitions`` holds one row per date of one load."""
    value = lambda v: "null" if v is None else f"'{v}'"
    specs = [f"PARTITION ({', '.join(f'{p} = {value(row[p])}' for p in PARTITION_COLUMNS)})" for row in partitions]
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(table)


def read_silver(spark: SparkSession, path: str, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Read a Silver folder; partition values keep their zero-padded text."""
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(path)


def _columns_on_disk(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data column found in any file of the folder, with its type."""
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    return {f.name: f.dataType.simpleString() for f in merged.fields if f.name not in PARTITION_COLUMNS}


def register_silver(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register a Silver folder as a table partitioned by date and make every
    partition and every column on disk visible.

    Columns come from the files, merged where they differ; a file without a column
    reads as nulls.  A table that exists gains the columns it lacks.
    """
    found = _columns_on_disk(spark, path)
    if spark.catalog.tableExists(table):
        _add_columns(spark, table, found)
    else:
        columns = ", ".join(f"`{name}` {kind}" for name, kind in [*found.items(), *((p, "string") for p in PARTITION_COLUMNS)])
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) "
            f"LOCATION '{path}' OPTIONS (mergeSchema 'true')"
        )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def partition_row_counts(table: DataFrame) -> DataFrame:
    """Rows per partition; a count reads no data columns, only file footers."""
    return table.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """The table's columns in order with Spark SQL type names."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def partition_date(df: DataFrame):
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def _grouped_copies(silver: DataFrame) -> DataFrame:
    earliest = F.min_by(F.struct(*PARTITION_COLUMNS), partition_date(silver))
    data = [c for c in silver.columns if c not in PARTITION_COLUMNS]
    return silver.groupBy(*data).agg(earliest.alias("_p")).select(
        *data, *[F.col(f"_p.{p}").alias(p) for p in PARTITION_COLUMNS]
    )


def possible_copies(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows split in two: those whose movie and stamp occur once, and the others.

    Copies share both, so only the others can hold any.  A narrow count finds them;
    while their keys are few, the joins broadcast these and no whole row is shuffled.
    """
    keys = ["id", "ingestion_timestamp"]
    repeated = checkpointed(silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys]))
    match = F.col("id").eqNullSafe(F.col("_k_id")) & F.col("ingestion_timestamp").eqNullSafe(F.col("_k_ingestion_timestamp"))
    return silver.join(repeated, match, "left_anti"), silver.join(repeated, match, "left_semi")


def without_replays(silver: DataFrame) -> DataFrame:
    """One row per group of copies (equal in all columns but the partition's,
    nulls and NaN equal), kept in the earliest partition among them."""
    single, candidates = possible_copies(silver)
    return single.unionByName(_grouped_copies(candidates))


def same_partition(a: DataFrame, b: DataFrame):
    """Equal partition values; rows without a date share a partition too."""
    return reduce(and_, [a[p].eqNullSafe(b[p]) for p in PARTITION_COLUMNS])


def changed_partitions(silver: DataFrame, repaired: DataFrame) -> DataFrame:
    """Partitions whose row count drops when copies are removed."""
    before = partition_row_counts(silver).withColumnRenamed("row_count", "before")
    after = partition_row_counts(repaired).withColumnRenamed("row_count", "after")
    return (
        before.join(after, same_partition(before, after), "left")
        .where(F.coalesce("after", F.lit(0)) < F.col("before"))
        .select(*[before[p] for p in PARTITION_COLUMNS], F.coalesce("after", F.lit(0)).alias("rows_after"))
    )


def _partition_path(values=None):
    """A partition's folders, from a row of its values or as a column that lets scans skip partitions."""
    if values is not None:
        return "/".join(f"{p}={NO_VALUE if values[p] is None else values[p]}" for p in PARTITION_COLUMNS)
    return F.concat_ws("/", *[F.concat(F.lit(f"{p}="), F.coalesce(p, F.lit(NO_VALUE))) for p in PARTITION_COLUMNS])


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, touched: list[Row]) -> None:
    """Make ``rows`` the whole content of the ``touched`` date partitions.

    All rows must lie in those partitions; one that gets no row is emptied.  The rows
    are materialised first, as they may come from the files that they replace.
    """
    replacement = checkpointed(rows)
    filled = {_partition_path(r) for r in replacement.select(*PARTITION_COLUMNS).distinct().collect()}
    location = table_location(spark, table)
    for row in touched:
        if _partition_path(row) not in filled:
            spec = ", ".join(f"{p}='{NO_VALUE if row[p] is None else row[p]}'" for p in PARTITION_COLUMNS)
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
            nothing = spark.createDataFrame([], replacement.drop(*PARTITION_COLUMNS).schema)
            nothing.write.mode("overwrite").parquet(f"{location}/{_partition_path(row)}")
    (
        replacement.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(location)
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def repair_replays(spark: SparkSession, table: str) -> DataFrame:
    """Remove replayed copies from a registered Silver table, rewriting only the
    partitions that lose rows.  Returns those partitions."""
    silver = spark.table(table)
    repaired = without_replays(silver)
    changed = checkpointed(changed_partitions(silver, repaired))
    targets = changed.collect()  # one row per changed date partition
    if targets:
        replace_partitions(spark, table, repaired.join(changed, same_partition(repaired, changed), "left_semi"), targets)
    return changed


def replace_days(spark: SparkSession, table: str, rebuilt: DataFrame) -> None:
    """Put ``rebuilt`` in the place of all rows of its ingestion dates.

    Old rows go by their ingestion date, so one that was written late, under another
    partition, is replaced too.  Only partitions that lose or gain rows are rewritten;
    other rows in them stay as they are.
    """
    rebuilt = checkpointed(rebuilt)
    silver = spark.table(table)
    days = [r[0] for r in rebuilt.select("ingestion_date").where("ingestion_date is not null").distinct().collect()]
    replaced = F.coalesce(F.col("ingestion_date").isin(days), F.lit(False))
    touched = silver.where(replaced).select(*PARTITION_COLUMNS).union(rebuilt.select(*PARTITION_COLUMNS)).distinct().collect()
    if touched:
        staying = silver.where(_partition_path().isin([_partition_path(r) for r in touched]) & ~replaced)
        replace_partitions(spark, table, staying.unionByName(rebuilt, allowMissingColumns=True), touched)


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


VERSIONS = ("version-a", "version-b")


def _free_version(spark: SparkSession, table: str, path: str) -> str:
    """The folder under ``path`` that the table is not read from."""
    current = table_location(spark, table) if spark.catalog.tableExists(table) else ""
    return f"{path}/{VERSIONS[f'{path}/{VERSIONS[0]}/' in f'{current}/']}"


def _show_version(spark: SparkSession, table: str, version: str, schema: T.StructType, same_columns: bool = False) -> None:
    """Point the table at a folder in one catalog step; ``same_columns`` if it is known to have this schema."""
    if same_columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        return
    known = spark.catalog.tableExists(table)
    if known and [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in schema]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # other columns need a new entry; its files stay
        spark.catalog.createTable(table, path=version, source="parquet", schema=schema)
    spark.catalog.refreshTable(table)


def publish_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace a table whole, so no row of an earlier publish survives.

    Two folders under ``path`` take turns.  The new rows are written over the version
    before last, then the catalog points the table at them in one step.  So the
    table exists at all times, a publish that fails leaves it as it was, and results
    read from the last version stay readable until the next publish.
    """
    spark = df.sparkSession
    version = _free_version(spark, table, path)
    df.write.mode("overwrite").parquet(version)
    _show_version(spark, table, version, df.schema)
    return spark.table(table)


def publish_in_turn(df: DataFrame, table: str, path: str, turn: str, turns: int) -> DataFrame:
    """Publish ``turns`` successive contents of a table, numbered from 0 by the column ``turn``.

    All are written by one job.  The table then shows each of them in order, so it takes
    the same states as with a publish for each.  They count as one publish for how long results stay readable.
    """
    publish_together_in_turn(df.sparkSession, {table: (df, path)}, turn, turns)
    return df.sparkSession.table(table)


def publish_together_in_turn(spark: SparkSession, contents: dict[str, tuple[DataFrame, str]], turn: str, turns: int) -> None:
    """``publish_in_turn`` for several tables, given with their contents and paths.  All of
    them show one turn before any shows the next."""
    versions = {}
    for table, (df, path) in contents.items():
        versions[table] = _free_version(spark, table, path)
        written = df.hint("rebalance", turn).write.mode("overwrite").option("partitionOverwriteMode", "static")
        written.partitionBy(turn).parquet(versions[table])
    schemas = {table: df.drop(turn).schema for table, (df, _) in contents.items()}
    for n in range(turns):
        for table, version in versions.items():
            _show_version(spark, table, f"{version}/{turn}={n}", schemas[table], n > 0)
    for table in contents:
        spark.catalog.refreshTable(table)
