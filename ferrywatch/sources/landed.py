"""Parse landed CSV files into typed rows, accepting or rejecting each line individually.

Sites export with their own tools, so every file has its own header, and one malformed line must not
invalidate the rest of its file. Spark's CSV reader applies one header to all files and silently repairs
stray quotes, so lines are split and validated here with string functions instead. Files are parsed in
the tasks that scan them; their text is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ferrywatch.functions.logic import ColumnOrName, as_column, holds
from ferrywatch.operators.relational import skew_aware_join, broadcast_if_small
from ferrywatch.sources import schemas
from ferrywatch.sources.schemas import (
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    SourceTable,
    build_schema,
)
from ferrywatch.sources.workspace import checkpoint


@dataclass(frozen=True, eq=False)
class ExtractKind:
    """A kind of landed file: the source table it feeds and the columns expected in its header."""

    name: str
    source: SourceTable
    schema: StructType


DAILY_FILES = ExtractKind("daily", schemas.DAILY, schemas.DAILY.schema)
EVENT_FILES = ExtractKind("events", schemas.EVENTS, schemas.REPORTED_EVENT_SCHEMA)
QUALITY_FILES = ExtractKind("quality", schemas.QUALITY, schemas.QUALITY.schema)
CHANGE_FILES = ExtractKind("changes", schemas.CHANGES, schemas.CHANGES.schema)
EXTRACT_KINDS = [DAILY_FILES, EVENT_FILES, QUALITY_FILES, CHANGE_FILES]

REJECTED_LINE_SCHEMA = build_schema(
    file_id=LONG, file_name=STRING, line_no=INT, line=STRING, reason=STRING
)

# A field is either quoted, with inner quotes doubled, or contains no quotes. The quantifiers are
# possessive so that a long field neither backtracks nor exhausts the regex engine's stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Spark's casts accept padding, signs and partial dates, so validate the exact format before casting.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    LONG: r"-?\d{1,18}",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN
    + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-]\d\d:[0-5]\d)",
}


def scan_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``<path>/<kind>/`` into a DataFrame with one row per file."""
    kind_names = [kind.name for kind in EXTRACT_KINDS]
    root = str(path).rstrip("/")
    files_df = spark.read.load(
        f"{root}/{{{','.join(kind_names)}}}",
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    relative_path_pattern = (
        rf"\A.*/\Q{root.rpartition('/')[2]}\E/(({'|'.join(kind_names)})/.*)"
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.regexp_extract("path", relative_path_pattern, 1).alias("file_name"),
        F.regexp_extract("path", relative_path_pattern, 2).alias("extract_kind"),
        F.col("modificationTime").alias("landed_ts_utc"),
        F.col("content").cast("string").alias("csv_text"),
    )


def get_superseded_file_ids(files_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of every file superseded by a later one with the same kind and name.

    The IDs are computed from file metadata only and broadcast if the result is small, so that joining
    them back to the files does not shuffle the file contents.
    """
    file_key = ["extract_kind", "file_name"]
    latest_df = files_df.groupBy(*file_key).agg(
        F.max(F.struct("landed_ts_utc", "file_id")).file_id.alias("latest_id")
    )
    versions_df = skew_aware_join(
        files_df.select(*file_key, "file_id"), latest_df, file_key
    )
    return broadcast_if_small(
        checkpoint(versions_df.filter("file_id != latest_id").select("file_id"))
    )


def get_current_files(files_df: DataFrame) -> DataFrame:
    """Return the files that have not been superseded."""
    return files_df.join(get_superseded_file_ids(files_df), "file_id", "left_anti")


def parse_lines(files_df: DataFrame, kind: ExtractKind) -> DataFrame:
    """Parse the files of one extract kind into one row per data line.

    Rows contain ``file_id``, ``file_name``, ``line_no`` (counting data lines from 1) and the kind's typed
    columns. Rejected rows also have a ``reason`` and the raw ``line``; both are null for accepted rows.
    """
    column_names = kind.schema.fieldNames()
    fields = F.col("fields")
    lines_df = (
        _with_header_positions(
            _opened(files_df.filter(F.col("extract_kind") == kind.name)),
            _header_positions(kind),
        )
        .select(
            "file_id",
            "file_name",
            "positions",
            "width",
            F.posexplode("body").alias("offset", "line"),
        )
        .withColumn("fields", _split_fields("line"))
        .withColumns(
            {
                field.name: _cast_field(_get_field(fields, index), field.dataType)
                for index, field in enumerate(kind.schema)
            }
        )
    )
    return lines_df.withColumn(
        "reason", _rejection_reason(fields, kind, already_typed=True)
    ).select(
        "file_id",
        "file_name",
        (F.col("offset") + 1).alias("line_no"),
        *column_names,
        "reason",
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
    )


def get_accepted_rows(lines_df: DataFrame, kind: ExtractKind) -> DataFrame:
    """Return the ``file_id`` and typed columns of the lines that ``parse_lines`` accepted."""
    return lines_df.filter(F.isnull("reason")).select(
        "file_id", *kind.schema.fieldNames()
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` rejected, with their source file and rejection reason."""
    return lines_df.filter(F.isnotnull("reason")).select(
        *REJECTED_LINE_SCHEMA.fieldNames()
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report line counts, reject counts and missing columns for every file, including superseded ones.

    The text is scanned once. Each file's lines are validated against its extract kind without being exploded.
    """
    header = F.coalesce("header", F.array())

    def dispatch_by_kind(build_expr: Callable[[ExtractKind], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("extract_kind") == kind.name, build_expr(kind))
                for kind in EXTRACT_KINDS
            ]
        )

    def count_accepted_lines(kind: ExtractKind) -> Column:
        return F.size(
            F.filter(
                F.transform("body", _split_fields),
                lambda fields: _rejection_reason(fields, kind).isNull(),
            )
        )

    audit_df = _with_header_positions(
        _opened(files_df), dispatch_by_kind(_header_positions)
    ).select(
        "file_id",
        "file_name",
        "extract_kind",
        F.size("body").cast("long").alias("data_lines"),
        F.coalesce(dispatch_by_kind(count_accepted_lines), F.lit(0))
        .cast("long")
        .alias("accepted_lines"),
        F.concat_ws(
            ",",
            dispatch_by_kind(
                lambda kind: F.array_except(F.lit(kind.schema.names), header)
            ),
        ).alias("missing_columns"),
    )
    return audit_df.join(
        get_superseded_file_ids(files_df).withColumn("superseded", F.lit(True)),
        "file_id",
        "left",
    ).select(
        "file_id",
        "file_name",
        "extract_kind",
        holds("superseded").alias("superseded"),
        "data_lines",
        "accepted_lines",
        (F.col("data_lines") - F.col("accepted_lines")).alias("rejected_lines"),
        "missing_columns",
    )


def _header_positions(kind: ExtractKind) -> Column:
    """Return the zero-based header index of each of the kind's columns, or -1 for a missing column."""
    return F.array(
        *[
            F.array_position("header", name).cast("int") - 1
            for name in kind.schema.names
        ]
    )


def _with_header_positions(files_df: DataFrame, positions: Column) -> DataFrame:
    return files_df.withColumns(
        {"positions": positions, "width": F.array_size("header")}
    )


def _get_field(fields: Column, index: int) -> Column:
    """Return a line's raw value for the schema column at ``index``, or null if it is missing or empty."""
    raw_value = F.get(fields, F.col("positions")[index])
    return F.when(raw_value != "", raw_value)


def _rejection_reason(
    fields: Column, kind: ExtractKind, already_typed: bool = False
) -> Column:
    """Return the rejection reason for a line, or null if the line is valid."""
    reason = (
        F.when(F.isnull("width"), "unreadable header")
        .when(fields.isNull(), "stray or unclosed quote")
        .when(F.size(fields) != F.col("width"), "wrong number of fields")
    )
    for index, field in enumerate(kind.schema):
        if field.dataType != STRING:
            raw_value = _get_field(fields, index)
            typed_value = (
                F.col(field.name)
                if already_typed
                else _cast_field(raw_value, field.dataType)
            )
            reason = reason.when(
                typed_value.isNull() & raw_value.isNotNull(), f"unreadable {field.name}"
            )
    return reason


def _opened(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields (null if the header is missing or malformed) and ``body`` lines."""
    text = F.coalesce("csv_text", F.lit(""))
    text_without_bom = F.when(
        text.startswith("\ufeff"), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.array_remove(F.split(text_without_bom, r"\r?\n"), "")
    return files_df.withColumn("lines", lines).withColumns(
        {
            "header": _split_fields(F.get("lines", 0)),
            "body": F.slice("lines", 2, F.size("lines")),
        }
    )


def _split_fields(line: ColumnOrName) -> Column:
    """The unquoted fields of a line, or null if it has a stray or unclosed quote."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_field(raw_value: Column, kind: DataType) -> Column:
    """Cast a raw value to the given data type, returning null if it is invalid."""
    return (
        raw_value
        if kind == STRING
        else F.when(
            raw_value.rlike(rf"\A{_TYPE_PATTERNS[kind]}\z"), raw_value.try_cast(kind)
        )
    )
