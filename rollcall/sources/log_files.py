"""The raw activity log: a folder per day, such as ``log-2024.01.15``, with one JSON event per line."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.dates import parse_date_from_name, dated_name
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sources.schemas import SCHEMAS, TEXT, struct_of

# log_date is derived from the directory name and is not part of the JSON record.
EVENT_SCHEMA = StructType(
    [field for field in SCHEMAS["activity_log"] if field.name != "log_date"]
)

# As in the search index, numbers may be encoded as strings, so read all fields as strings and then cast them.
RAW_EVENT_SCHEMA = struct_of(**dict.fromkeys(EVENT_SCHEMA.names, TEXT))

REQUIRED_FIELDS = ("menu", "action", "center")


def parse_event(fields: Column, fallback_id: Column) -> Column:
    """Cast string fields to an event struct. Invalid values become null; ``event_id`` defaults to ``fallback_id``."""
    typed_fields = {
        field.name: fields[field.name].try_cast(field.dataType)
        for field in EVENT_SCHEMA
    }
    typed_fields["event_id"] = F.coalesce(typed_fields["event_id"], fallback_id)
    return F.struct(*(value.alias(name) for name, value in typed_fields.items()))


@dataclass(frozen=True)
class LogFolders:
    """Reads the daily log directories under ``path`` whose names start with ``prefix``."""

    path: str
    prefix: str = "log"

    def days(self, spark: SparkSession) -> list[date]:
        """List the dates that have a log directory."""
        pattern = re.compile(rf"{re.escape(self.prefix)}-(\d{{4}})\.(\d\d)\.(\d\d)")
        matches = map(pattern.fullmatch, HadoopDirectory(spark, self.path).names())
        return [date(*map(int, match.groups())) for match in matches if match]

    def read(self, spark: SparkSession, days: Iterable[date]) -> DataFrame:
        """Return each raw ``line`` for the given days with its ``log_date``, parsed ``event`` and ``problem``.

        ``problem`` is ``malformed`` if the line is not valid JSON, ``incomplete`` if a required field is missing
        or cannot be cast, and otherwise null. Lines without an ID get a generated one and count as distinct events.
        """
        lines = spark.read.text(
            [f"{self.path}/{dated_name(self.prefix, day)}" for day in days]
        )
        dir_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        parsed = lines.select(
            parse_date_from_name(dir_name).alias("log_date"),
            F.col("value").alias("line"),
            F.from_json("value", RAW_EVENT_SCHEMA).alias("fields"),
            F.xxhash64("_metadata.file_path", F.monotonically_increasing_id()).alias(
                "spare_id"
            ),
        )
        events = parsed.select(
            "log_date",
            "line",
            parse_event(F.col("fields"), F.col("spare_id")).alias("event"),
        )
        complete = F.least(
            *(F.col("event")[name].isNotNull() for name in REQUIRED_FIELDS)
        )
        return events.withColumn(
            "problem",
            F.when(~_is_json(F.col("line")), "malformed").when(~complete, "incomplete"),
        )


def _is_json(line: Column) -> Column:
    """Check whether ``line`` contains exactly one JSON value.

    Spark's parser ignores anything after the first value, so the line is wrapped in an array under a random key
    and followed by a random sentinel. The input cannot forge either, so the sentinel is the second element only
    if the line neither adds an extra value nor closes the array.
    """
    sentinel = f"m{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit(f'{{"{sentinel}":['), line, F.lit(f',"{sentinel}"]}}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.get(
        F.from_json(wrapped, f"{sentinel} array<string>", strict_options)[sentinel], 1
    ).eqNullSafe(sentinel)
