"""Bronze NDJSON: writing dated files, strict and tolerant reading, validation.

Line rules: surrounding white space is stripped, empty lines are skipped,
one trailing comma is removed, and what remains must be exactly one JSON
object.  A strict read rejects a whole file for one malformed line; a
tolerant read drops only that line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from marquee import config
from marquee.functions.dates import date_parts, parse_ingestion_time
from marquee.functions.json_fields import parse_object, strip_line, typed_fields, with_typed_fields
from marquee.functions.keys import decode_key, is_bronze_data_key
from marquee.schemas import BRONZE_BATCH_SCHEMA, BRONZE_COLUMNS, BRONZE_FIELDS, PARTITION_COLUMNS

BLANK, BAD, RECORD = "blank", "bad", "record"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, bad or record) and ``obj`` (the parsed object of a record).

    The stripped text and the parsed object are separate steps, so each is
    computed once per line.
    """
    stripped = lines.withColumn("_text", strip_line(F.col("line")))
    parsed = stripped.withColumn("obj", parse_object(F.col("_text")))
    kind = F.when(F.col("_text") == "", F.lit(BLANK)).when(F.col("obj").isNull(), F.lit(BAD)).otherwise(F.lit(RECORD))
    return parsed.withColumn("kind", kind).drop("_text")


def records_only(classified: DataFrame, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """The record lines with their parsed object.

    Selected by exploding a one-element array rather than by a filter: a
    filter would be pushed below the parse and repeat it for every line.
    """
    one = F.when(F.col("kind") == RECORD, F.array("obj"))
    return classified.select(*keep, F.explode(one).alias("obj"))


def _records(classified: DataFrame) -> DataFrame:
    return with_typed_fields(records_only(classified), "obj", BRONZE_FIELDS, ["file_path", "line_no"])


def file_outcomes(classified: DataFrame) -> DataFrame:
    """One row per file: its first malformed line, null when it has none.

    Only file path, line number and kind are shuffled, never the text.
    """
    return classified.groupBy("file_path").agg(
        F.min(F.when(F.col("kind") == BAD, F.col("line_no"))).alias("first_bad_line")
    )


def bronze_read(lines: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Records of files without a malformed line.

    ``outcomes`` (from ``file_outcomes``) can be passed when the caller has
    already materialised them, so the lines are classified only once more.
    """
    classified = classify_lines(lines)
    outcomes = file_outcomes(classified) if outcomes is None else outcomes
    rejected = outcomes.where(F.col("first_bad_line").isNotNull()).select("file_path")
    return _records(classified.join(rejected, "file_path", "left_anti"))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Quarantine list of the strict read: file and first bad line number."""
    return file_outcomes(classify_lines(lines)).where(F.col("first_bad_line").isNotNull())


def bronze_read_tolerant(lines: DataFrame) -> DataFrame:
    """Records of every well-formed line, whatever else its file holds."""
    return _records(classify_lines(lines))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of the tolerant read: each malformed line with its text."""
    return classify_lines(lines).where(F.col("kind") == BAD).select("file_path", "line_no", "line")


def validation_report(lines: DataFrame) -> DataFrame:
    """Per file: blank, malformed and incomplete lines, and whether it is accepted."""
    classified = classify_lines(lines)
    record = F.col("kind") == RECORD
    fields = F.struct(*typed_fields(F.col("obj"), [("id", T.LongType()), ("title", T.StringType())]))
    title_kind = F.schema_of_variant(F.try_variant_get(F.col("obj"), "$.title", "variant"))
    with_fields = classified.withColumns({"_f": fields, "_title_kind": title_kind})
    report = with_fields.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == BLANK, 1)).alias("blank_lines"),
        F.count(F.when(F.col("kind") == BAD, 1)).alias("bad_lines"),
        F.count(F.when(record, 1)).alias("records"),
        F.count(F.when(record & F.col("_f.id").isNull(), 1)).alias("missing_id"),
        F.count(F.when(record & (F.col("_title_kind").isNull() | (F.col("_title_kind") == "VOID")), 1)).alias("missing_title"),
    )
    return report.withColumn("accepted", F.col("bad_lines") == 0)


def known_and_dropped(lines: DataFrame) -> DataFrame:
    """Per record: which of the 13 known fields occur and which other keys are dropped."""
    classified = records_only(classify_lines(lines))
    keys = F.map_keys(F.try_variant_get(F.col("obj"), "$", "map<string,variant>"))
    known = F.array(*[F.lit(c) for c in BRONZE_COLUMNS])
    return classified.select(
        "file_path", "line_no",
        F.filter(known, lambda k: F.array_contains(keys, k)).alias("present"),
        F.array_sort(F.array_distinct(F.filter(keys, lambda k: ~F.array_contains(known, k)))).alias("dropped"),
    )


def number_lines(text: DataFrame) -> DataFrame:
    """(file_path, line_no, line) from a text scan with ``full_path`` and ``value``.

    Files are read in splits, so no task holds a whole file.  A line's number
    is the count of lines in the file's earlier splits plus its place in its
    own split; both come from one-row-per-split aggregates, never from a
    window over a file.
    """
    # Both uses of ``tagged`` scan the same files into the same splits and
    # partitions, so partition ids and row positions agree between them.
    tagged = text.select(
        "full_path", "value",
        F.col("_metadata.file_block_start").alias("_start"),
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_row"),
    )
    splits = tagged.groupBy("full_path", "_start", "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("full_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(offsets, ["full_path", "_start", "_part"])
    return numbered.select(
        "full_path", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def relative_key(full_path: F.Column, root: str) -> F.Column:
    """A storage path as its key under ``root``; %XX escapes decoded, '+' kept."""
    base = root.rstrip("/")
    base_path = base.split(":", 1)[-1] if re.match(r"^[a-z][a-z0-9+.-]*:", base) else base
    relative = F.regexp_extract(full_path, "^.*?" + re.escape(base_path.lstrip("/")) + "/(.*)$", 1)
    return F.try_url_decode(F.regexp_replace(relative, r"\+", "%2B"))


def text_files(spark: SparkSession, paths, suffix: str = config.BRONZE_SUFFIX) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    return reader.text(paths).select(F.col("_metadata.file_path").alias("full_path"), "value", "_metadata")


def lines_from_storage(spark: SparkSession, root: str, prefix: str = config.BRONZE_PREFIX,
                       suffix: str = config.BRONZE_SUFFIX) -> DataFrame:
    """Bronze files under ``root/prefix`` as (file_path, line_no, line) rows;
    only names ending in ``suffix`` are read, and ``file_path`` is the key
    relative to ``root``."""
    numbered = number_lines(text_files(spark, f"{root.rstrip('/')}/{prefix}", suffix))
    return numbered.select(relative_key(F.col("full_path"), root).alias("file_path"), "line_no", "line")


def bronze_files(lines: DataFrame, prefix: str = config.BRONZE_PREFIX, suffix: str = config.BRONZE_SUFFIX) -> DataFrame:
    """Lines of Bronze data files only (prefix and suffix checked on the path)."""
    return lines.where(is_bronze_data_key(F.col("file_path"), prefix, suffix))


def arrived_files(arrivals: DataFrame, prefix: str = config.BRONZE_PREFIX, suffix: str = config.BRONZE_SUFFIX) -> DataFrame:
    """Distinct accepted Bronze files named by object-created notifications."""
    decoded = arrivals.withColumn("object_key", decode_key(F.col("object_key")))
    return (
        decoded.where(is_bronze_data_key(F.col("object_key"), prefix, suffix))
        .groupBy("bucket", "object_key")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.count(F.lit(1)).alias("deliveries"),
            F.max("object_size").alias("object_size"),
        )
    )


def with_stamp_date(bronze: DataFrame) -> DataFrame:
    """Add the zero-padded UTC date parts of each row's parsed run stamp."""
    return bronze.select("*", *date_parts(F.to_date(parse_ingestion_time(F.col("ingestion_timestamp")))))


def write_bronze(bronze: DataFrame, path: str, mode: str = "append", within: Sequence[str] = ()) -> DataFrame:
    """Write rows whose stamp parses as NDJSON under ``year=/month=/day=`` of the
    stamp's UTC date, null fields written out.  Returns the rejected rows.

    ``within`` names columns whose folders hold the dates; overwriting then replaces
    only the folders that get rows."""
    dated = with_stamp_date(bronze)
    folders = [*within, *PARTITION_COLUMNS]
    (
        dated.where(F.col("year").isNotNull())
        .hint("rebalance", *folders)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if within else "static")
        .partitionBy(*folders)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return dated.where(F.col("year").isNull()).drop(*PARTITION_COLUMNS)


def read_bronze_json(spark: SparkSession, path: str | list[str], schema: T.StructType = BRONZE_BATCH_SCHEMA, root: str | None = None) -> DataFrame:
    """Read dated Bronze NDJSON back with a fixed schema; partition values stay text.
    Several paths need the ``root`` that they share."""
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS])
    reader = spark.read.option("basePath", root) if root else spark.read
    return (
        reader.schema(full)
        .option("mode", "FAILFAST")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )


def run_bronze_schema(more_fields: Sequence = ()) -> T.StructType:
    """Bronze rows keyed by fetch run and place in the run."""
    more = [T.StructField(name, kind) for name, kind in more_fields]
    return T.StructType([T.StructField("run_id", T.LongType())] + list(BRONZE_BATCH_SCHEMA.fields[1:]) + more)
