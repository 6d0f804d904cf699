"""Read the source tables, as batches or streams, with their declared schemas."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.display import format_template
from ferrywatch.functions.logic import named
from ferrywatch.sources import schemas
from ferrywatch.sources.filesystem import Folder
from ferrywatch.sources.schemas import TIMESTAMP, LONG, STRING, SourceTable

# Supported source formats, in order of preference; each is also the file extension.
FORMATS = ("parquet", "orc", "csv", "json")

# Process a backlog in micro-batches of about this size, to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 256 * 1024**3

_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


class MissingColumns(ValueError):
    """Extracts lack columns that the model needs. ``columns`` names each like ``transfer_events.status``."""

    def __init__(self, columns: list[str]) -> None:
        super().__init__(f"the extracts lack needed columns: {', '.join(columns)}")
        self.columns = columns


def require_columns(columns_by_source: Mapping[SourceTable, Iterable[str]]) -> None:
    """Raise ``MissingColumns`` if any source lacks a required column. Matching is case-insensitive."""
    lowercase_columns = {
        source: {name.lower() for name in names}
        for source, names in columns_by_source.items()
    }
    if missing := [
        f"{source.name}.{name}"
        for source in columns_by_source
        for name in source.needed
        if name not in lowercase_columns[source]
    ]:
        raise MissingColumns(missing)


def _get_declared_columns(source: SourceTable, names: Iterable[str]) -> list[str]:
    lowercase_columns = {name.lower() for name in names}
    return [name for name in source.columns if name in lowercase_columns]


class Extracts:
    """The source tables of one fleet, each opened lazily on first access.

    A missing required column raises an error. A missing optional column is omitted rather than
    filled with nulls, so only the jobs that use it fail.
    """

    def __init__(self, open_table: Callable[[SourceTable], DataFrame]) -> None:
        self._opened = cache(open_table)

    def table(self, source: SourceTable) -> DataFrame:
        """Return a table with only its declared columns, in schema order."""
        df = self._opened(source)
        require_columns({source: df.columns})
        return df.select(*_get_declared_columns(source, df.columns))

    def whole_table(self, source: SourceTable) -> DataFrame:
        """Return ``table`` plus any extra columns, for sources whose rows pass through to a model.

        An extra column whose name collides with a column of that model is prefixed with ``source_``.
        """
        if source not in schemas.RESERVED_COLUMNS_BY_SOURCE:
            return self.table(source)
        df = self._opened(source)
        used_names = {
            *schemas.RESERVED_COLUMNS_BY_SOURCE[source],
            *map(str.lower, df.columns),
        }
        extra_columns = []
        for name in (name for name in df.columns if name.lower() not in source.columns):
            alias = name
            while (
                name.lower() in schemas.RESERVED_COLUMNS_BY_SOURCE[source]
                and alias.lower() in used_names
            ):
                alias = f"source_{alias}"
            extra_columns.append(named(name).alias(alias))
        return df.select(*self.table(source).columns, *extra_columns)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Extracts":
        """Create extracts from existing DataFrames, keyed by table name."""
        return cls(lambda source: tables[source.name])

    @property
    def daily(self) -> DataFrame:
        """Volumes and p95 latency per site and day."""
        return self.table(schemas.DAILY)

    @property
    def events(self) -> DataFrame:
        """Transfer events, one row per batch."""
        return self.table(schemas.EVENTS)

    @property
    def quality(self) -> DataFrame:
        """Validation results per site, day and rule."""
        return self.table(schemas.QUALITY)

    @property
    def changes(self) -> DataFrame:
        """The change log."""
        return self.table(schemas.CHANGES)

    @property
    def deployments(self) -> DataFrame:
        """Rollouts, rollbacks and redeployments per site."""
        return self.table(schemas.DEPLOYMENTS)

    @property
    def updates(self) -> DataFrame:
        """Late-arriving and restated daily rows."""
        return self.table(schemas.UPDATES)

    @property
    def landed_files(self) -> DataFrame:
        """Landed CSV files and their raw text."""
        return self.table(schemas.LANDED_FILES)


class ExtractFolder(Extracts):
    """Extracts stored in a folder as ``<table>.<format>``, each a file or a folder of files.

    ``file_names`` overrides the file name per table, such as ``{"transfer_daily": "days.csv"}``.
    ``csv_options`` are passed to Spark's CSV reader, such as ``sep``, or ``multiLine`` for values with line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_names: Mapping[str, str] | None = None,
        csv_options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(self._read)
        self.spark = spark
        self.folder = Folder(spark, path)
        self._file_names = dict(file_names or {})
        self._csv_options = dict(csv_options or {})

    def _find(self, source: SourceTable) -> str | None:
        """Return the name a table is stored under, or None if it is not in the folder."""
        configured_name = self._file_names.get(source.name)
        if configured_name and not self.folder.holds(configured_name):
            raise FileNotFoundError(
                f"{self.folder / configured_name} was named for {source.name} but does not exist"
            )
        return configured_name or next(
            filter(
                self.folder.holds,
                [f"{source.name}.{extension}" for extension in FORMATS],
            ),
            None,
        )

    def _locate(self, source: SourceTable) -> tuple[str, str]:
        """Return a table's file name and format, raising if it is missing or the format is unsupported."""
        name = self._find(source)
        if name is None:
            raise FileNotFoundError(f"{self.folder.path} holds no {source.name} table")
        file_format = name.rpartition(".")[2]
        if file_format not in FORMATS:
            raise ValueError(f"{name} must end in one of: {', '.join(FORMATS)}")
        return name, file_format

    def holds(self, source: SourceTable) -> bool:
        """Return whether the table exists in the folder."""
        return self._find(source) is not None

    def require(self, sources: list[SourceTable]) -> None:
        """Open the tables concurrently and report all missing required columns in one ``MissingColumns`` error."""
        tables = run_concurrently(
            self.spark, *[partial(self._opened, source) for source in sources]
        )
        require_columns({source: df.columns for source, df in zip(sources, tables)})

    def _stored_schema(self, source: SourceTable) -> StructType:
        """Build the read schema: declared columns present in the files, with their declared types, then any extras."""
        name, file_format = self._locate(source)
        try:
            inferred_schema = self.spark.read.load(
                self.folder / name, file_format, **_READ_OPTIONS
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            inferred_schema = None
        # An empty folder or JSON without records has no rows to validate, so fall back to the declared schema.
        if not inferred_schema:
            return source.schema
        declared_fields = [
            source.schema[name]
            for name in _get_declared_columns(source, inferred_schema.names)
        ]
        return StructType(
            [
                *declared_fields,
                *(
                    field
                    for field in inferred_schema
                    if field.name.lower() not in source.columns
                ),
            ]
        )

    def _read(self, source: SourceTable) -> DataFrame:
        name, file_format = self._locate(source)
        if file_format == "csv":
            return read_csv(self.spark, self.folder / name, source, **self._csv_options)
        return self.spark.read.load(
            self.folder / name,
            file_format,
            self._stored_schema(source),
            **_READ_OPTIONS,
        )

    def stream(
        self, source: SourceTable, micro_batch_bytes: int = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read a table as a stream that processes each file once as it arrives, regardless of file age."""
        name, file_format = self._locate(source)
        if file_format == "csv":
            raise ValueError(
                "a CSV stream would bind columns by position; stream it as landed files instead"
            )
        schema = self._stored_schema(source)
        require_columns({source: schema.names})
        # Spark can stream a single file only if its path is a glob pattern.
        path = self.folder / (f"{{{name}}}" if self.folder.holds_file(name) else name)
        stream_options = {
            "maxBytesPerTrigger": micro_batch_bytes,
            "maxFileAge": "36500d",
        }
        df = self.spark.readStream.load(
            path, file_format, schema, **_READ_OPTIONS, **stream_options
        )
        return df.select(*_get_declared_columns(source, schema.names))

    def fingerprint(self, sources: Iterable[SourceTable]) -> str:
        """Hash the tables' file paths, sizes and modification times for change detection."""
        paths = [self.folder / self._locate(source)[0] for source in sources]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = files.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        )
        return digest.first()[0] or "no files"


InputFolder = str | ExtractFolder


def open_folder(spark: SparkSession, folder: InputFolder) -> ExtractFolder:
    """Create an ``ExtractFolder`` from a path, or return an existing instance unchanged."""
    return folder if isinstance(folder, ExtractFolder) else ExtractFolder(spark, folder)


def read_csv(
    spark: SparkSession, path: str, source: SourceTable, **options: str
) -> DataFrame:
    """Read a CSV table, matching the source's columns by header name.

    Extra columns pass through as strings, and timestamps without a time zone are treated as UTC.
    A malformed value fails the job. To quarantine such lines instead, or to read files with
    different headers, load them as landed files.
    """
    default_options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.options(**default_options | options).csv(path)
    parsed_columns = [
        _parse_column(name, source.schema[name].dataType).alias(name)
        for name in _get_declared_columns(source, raw_df.columns)
    ]
    return raw_df.select(
        *parsed_columns,
        *(named(name) for name in raw_df.columns if name.lower() not in source.columns),
    )


def _parse_column(name: str, data_type: DataType) -> Column:
    raw_value = F.col(name)
    if data_type == STRING:
        return raw_value
    if data_type == TIMESTAMP:
        has_timezone = raw_value.rlike(r":\d\d(\.\d+)?\s*[-+A-Z]")
        utc_string = format_template("{}Z", raw_value.try_cast("timestamp_ntz"))
        parsed_value = (
            F.when(has_timezone, raw_value).otherwise(utc_string).try_cast(data_type)
        )
    elif data_type == LONG:
        # DataFrame libraries export integers as floats (12.0) when the column contains nulls.
        parsed_value = F.regexp_replace(raw_value, r"\.0+$", "").try_cast(data_type)
    else:
        parsed_value = raw_value.try_cast(data_type)
    parse_error = F.raise_error(
        format_template(
            f"cannot read '{{}}' in column {name} as {data_type.simpleString()}",
            raw_value,
        )
    )
    return F.when(raw_value.isNotNull(), F.coalesce(parsed_value, parse_error))
