"""Read and write model outputs, and track which of them are complete."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrywatch.functions.logic import any_of, named
from ferrywatch.sources.filesystem import Folder

TABLE_FORMATS = ("csv", "parquet", "orc", "json")

# RFC 4180 with a header. Null is written as an empty field and an empty string as "" to keep them distinct.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": False},
}
# Spark reads "" as null by default, so set nullValue to a sentinel that cannot occur in the data.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "csv": _WRITE_OPTIONS["csv"] | {"nullValue": "\ufdd0null\ufdd0", "mode": "FAILFAST"}
}

_DRAFTS, _REPLACED = "_drafts", "_replaced"


class OutputFolder:
    """A directory with one subdirectory per output, each fully overwritten on every write.

    An output's status file is marked incomplete before a write and complete once the write has committed,
    so partial files from an interrupted run are never read as a complete output. The status file also
    records the output's format, schema and build ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def path_of(self, name: str) -> str:
        """Return the directory containing an output's files."""
        return self._folder / name

    @property
    def drafts(self) -> "OutputFolder":
        """The staging area that hides a build's outputs from readers until it can ``publish`` them all."""
        return OutputFolder(self.spark, self._folder / _DRAFTS)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "csv",
        build_id: str | None = None,
    ) -> None:
        """Overwrite an output, collecting its row count during the write."""
        self.withdraw(name)
        # A CSV file is splittable on read only if none of its values contain line breaks.
        string_cols = [
            named(column)
            for column, dtype in df.dtypes
            if dtype == "string" and file_format == "csv"
        ]
        has_line_break = any_of(
            [
                F.lit(False),
                *(col.contains(char) for col in string_cols for char in "\r\n"),
            ]
        )
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(has_line_break).alias("multi_line_rows"),
        )
        observed_df.write.save(
            self.path_of(name),
            file_format,
            "overwrite",
            **_WRITE_OPTIONS.get(file_format, {}),
        )
        status = {
            "complete": True,
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "build": build_id,
        }
        self._folder.write_note(f"_status/{name}.json", status | observation.get)

    def publish(self, name: str) -> None:
        """Promote a complete output from staging. The previous version is archived under ``_replaced``."""
        status = self.drafts._complete_status(name)
        self.withdraw(name)
        if self._folder.holds(name):
            self._folder.move(name, f"{_REPLACED}/{name}-{uuid.uuid4().hex}")
        self._folder.move(f"{_DRAFTS}/{name}", name)
        self._folder.write_note(f"_status/{name}.json", status)

    def withdraw(self, name: str) -> None:
        """Mark an output as incomplete. Its files remain until it is overwritten."""
        if self._folder.holds(f"_status/{name}.json"):
            self._folder.write_note(f"_status/{name}.json", {"complete": False})

    def _status(self, name: str) -> dict[str, Any] | None:
        status = self._folder.read_note(f"_status/{name}.json")
        return (
            status
            if status and status["complete"] and self._folder.holds(name)
            else None
        )

    def _complete_status(self, name: str) -> dict[str, Any]:
        if (status := self._status(name)) is None:
            raise FileNotFoundError(f"{self._folder.path} holds no finished {name}")
        return status

    def row_count(self, name: str) -> int:
        """Return an output's recorded row count. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        return self._complete_status(name)["rows"]

    def is_complete(self, name: str, build_id: str | None = None) -> bool:
        """Return whether the output is complete and, if ``build_id`` is given, was written by that build."""
        status = self._status(name)
        return status is not None and build_id in (None, status["build"])

    def find(self, name: str) -> DataFrame | None:
        """Read an output with its recorded schema, or return None if it is missing or incomplete."""
        return self.read(name) if self.is_complete(name) else None

    def read(self, name: str) -> DataFrame:
        """Read an output. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        status = self._complete_status(name)
        schema = StructType.fromJson(status["schema"])
        options = _READ_OPTIONS.get(status["format"], {})
        multi_line = status["format"] == "csv" and status.get("multi_line_rows") != 0
        return self.spark.read.load(
            self.path_of(name),
            status["format"],
            schema,
            multiLine=multi_line,
            **options,
        )
