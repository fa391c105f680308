"""Journey ingestion: header filter, field split, typing, validation, counters.

Every function maps DataFrames to DataFrames and runs no action. A ``lines``
frame is any DataFrame with a ``value STRING`` column holding one physical line
of a journey extract; its other columns (``line_id``, ``file_name``, ...) pass
through untouched.

A journey line is valid exactly when it has at least nine fields, fields 2, 3,
5 and 8 (1-based) are strict 32-bit integers, and fields 4 and 7 are lenient
``D/M/Y H:M`` date-times. Extra fields are ignored; negative durations, ends
before starts and repeated rental ids are all valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.dates import lenient_date_parts, timestamp_from_parts
from pedalstat.functions.fields import split_fields
from pedalstat.functions.numbers import strict_int

# Lines starting with this text (case-sensitive, untrimmed) are headers.
HEADER_PREFIX = "Rental"

# The nine journey fields in file order, with how each is read.
JOURNEY_FIELDS = (
    ("rental_id", "text"),
    ("duration", "int"),
    ("bike_id", "int"),
    ("end_ts", "timestamp"),
    ("end_station_id", "int"),
    ("end_station_name", "text"),
    ("start_ts", "timestamp"),
    ("start_station_id", "int"),
    ("start_station_name", "text"),
)
JOURNEY_COLUMNS = tuple(name for name, _ in JOURNEY_FIELDS)

# Reject reasons, in the order the rules are checked: the first that applies wins.
TOO_FEW_FIELDS = "too_few_fields"
FIELD_REASONS = (
    ("duration", "bad_duration"),
    ("bike_id", "bad_bike_id"),
    ("end_ts", "bad_end_date"),
    ("end_station_id", "bad_end_station_id"),
    ("start_ts", "bad_start_date"),
    ("start_station_id", "bad_start_station_id"),
)

_READERS = {"text": lambda c: c, "int": strict_int}


def is_header_or_blank(value: Column, prefix: str = HEADER_PREFIX) -> Column:
    """True for lines the header filter drops: empty, or starting with the prefix.

    A null line counts as dropped, so the flag itself is never null.
    """
    return F.coalesce((value == "") | value.startswith(prefix), F.lit(True))


def drop_headers(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop empty lines and lines starting with ``prefix``, anywhere in any file.

    The test is a plain equality and prefix match, so it reaches the Parquet
    scan as pushed filters. Lines of blanks, lower-case or quoted headers pass
    and are later rejected.
    """
    value = F.col("value")
    return lines.where((value != "") & ~value.startswith(prefix))


def with_fields(lines: DataFrame, name: str = "fields") -> DataFrame:
    """Add the line's fields as ``ARRAY<STRING>``.

    The split is emitted through a one-element generator, so the optimizer
    cannot copy it into later predicates: each line is split exactly once per
    scan.
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col("value")))).alias(name))


def type_journeys(lines: DataFrame) -> DataFrame:
    """Split, type and validate journey lines (header filter not included).

    Adds the nine journey columns, ``is_valid`` (never null) and
    ``reject_reason`` (the first broken rule, null for valid rows). Invalid rows
    carry null journey columns. Each field is parsed once: the parsed values
    pass through a second generator before validity is derived, so a filter on
    ``is_valid`` reads ready values instead of parsing again.
    """
    return type_fields(with_fields(lines, "_fields"))


def type_fields(split: DataFrame) -> DataFrame:
    """Type and validate lines whose fields are in ``_fields``; see :func:`type_journeys`."""
    keep = [F.col(c) for c in split.columns if c != "_fields"]
    fields = [F.get(F.col("_fields"), i) for i in range(len(JOURNEY_FIELDS))]
    read = split.select(
        *keep,
        F.coalesce(F.size("_fields"), F.lit(0)).alias("_n"),
        *[
            (lenient_date_parts(fields[i]) if kind == "timestamp" else _READERS[kind](fields[i])).alias(f"_{name}")
            for i, (name, kind) in enumerate(JOURNEY_FIELDS)
        ],
    )
    parsed = read.select(
        *keep,
        "_n",
        *[
            (timestamp_from_parts(F.col(f"_{name}")) if kind == "timestamp" else F.col(f"_{name}")).alias(f"_{name}")
            for name, kind in JOURNEY_FIELDS
        ],
    )
    checked = [name for name, _ in FIELD_REASONS]
    enough = F.col("_n") >= len(JOURNEY_FIELDS)
    is_valid = enough
    for name in checked:
        is_valid = is_valid & F.col(f"_{name}").isNotNull()
    reason = F.when(~enough, F.lit(TOO_FEW_FIELDS))
    for name, label in FIELD_REASONS:
        reason = reason.when(F.col(f"_{name}").isNull(), F.lit(label))
    record = F.struct(
        *[F.col(f"_{name}").alias(f"_{name}") for name in JOURNEY_COLUMNS],
        is_valid.alias("is_valid"),
        reason.alias("reject_reason"),
    )
    validated = parsed.select(*keep, F.inline(F.array(record)))
    return validated.select(
        *keep,
        *[F.when(F.col("is_valid"), F.col(f"_{name}")).alias(name) for name in JOURNEY_COLUMNS],
        "is_valid",
        "reject_reason",
    )


def ingest(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Header filter then typing: one row per line that is not dropped."""
    return type_journeys(drop_headers(lines, prefix))


DROPPED = "dropped"
REJECTED = "rejected"
VALID = "valid"


def classify_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Every line typed and given a ``status``: dropped, rejected or valid.

    Unlike :func:`ingest`, nothing is filtered out, so per-file and whole-run
    accounting can check that dropped + rejected + valid equals the lines read.
    Journey columns are null for dropped lines.
    """
    flagged = lines.withColumn("_dropped", is_header_or_blank(F.col("value"), prefix))
    typed = type_journeys(flagged)
    status = (
        F.when(F.col("_dropped"), F.lit(DROPPED))
        .when(F.col("is_valid"), F.lit(VALID))
        .otherwise(F.lit(REJECTED))
    )
    return typed.select(
        *lines.columns,
        *[F.when(~F.col("_dropped"), F.col(c)).alias(c) for c in JOURNEY_COLUMNS],
        (F.col("is_valid") & ~F.col("_dropped")).alias("is_valid"),
        F.when(~F.col("_dropped"), F.col("reject_reason")).alias("reject_reason"),
        status.alias("status"),
    )


def valid_journeys(typed: DataFrame) -> DataFrame:
    """Keep the valid journeys and discard the rest."""
    return typed.where(F.col("is_valid"))


def invalid_lines(typed: DataFrame) -> DataFrame:
    """The rows that failed validation, still carrying their original line."""
    return typed.where(~F.col("is_valid"))


def ingest_counters(typed: DataFrame) -> DataFrame:
    """One row of data-quality counters over typed (header-filtered) lines.

    ``elements_added`` is counted before validation, so it equals
    ``total_elements``; ``elements_valid`` is the number of valid journeys.
    """
    total = F.count(F.lit(1))
    return typed.agg(
        total.alias("total_elements"),
        total.alias("elements_added"),
        F.count_if(~F.col("is_valid")).alias("elements_discarded"),
        F.count_if(F.col("is_valid")).alias("elements_valid"),
    )


def project_journeys(journeys: DataFrame) -> DataFrame:
    """The seven output fields of a journey, station names dropped, in output order."""
    return journeys.select(
        "rental_id",
        "bike_id",
        "start_station_id",
        "start_ts",
        "end_ts",
        "end_station_id",
        "duration",
    )
