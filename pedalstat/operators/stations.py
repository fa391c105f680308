"""The station dimension: typing, checking and the one-row-per-station lookup.

A station line is ``<prefix>_<n>[_suffix],<name>,<lat>,<lon>[,extra...]`` with no
header. The station id is the second ``_``-separated piece of the first field,
read as a strict 32-bit integer (``Rack_7_old`` and ``Rack_0007`` both give 7).
Latitude and longitude are plain decimals with optional exponent and no range
check. Fields split by the same rules as journey lines.

A bad or repeated station line makes the whole lookup fail with one clear error
before any output is written, instead of silently dropping or duplicating
report rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.fields import split_fields
from pedalstat.functions.numbers import strict_double, strict_int

# Station line problems, in the order they are checked: the first that applies wins.
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_COORDINATE = "bad_coordinate"
REPEATED_ID = "repeated_id"

STATION_COLUMNS = ("station_id", "station_name", "lat", "lon")

# A lookup with at most this many rows (about 80 bytes each, so some 20 MB) is
# broadcast to the join; a larger one is joined by shuffle.
MAX_BROADCAST_STATIONS = 250_000


class StationFileError(ValueError):
    """The station file holds a line the lookup cannot accept."""


def station_id_of(first_field: Column) -> Column:
    """Station id from ``<prefix>_<n>[...]``: the second ``_`` piece as a strict int."""
    return strict_int(F.get(F.split(first_field, "_", -1), 1))


def type_stations(lines: DataFrame) -> DataFrame:
    """Type every station line (no header skipping) and name its own problem.

    Adds ``station_id``, ``station_name``, ``lat``, ``lon`` and ``problem``,
    which is null for a line that is acceptable on its own. Repeated ids are
    found by :func:`station_problems`.
    """
    keep = [F.col(c) for c in lines.columns]
    split = lines.select(*keep, F.explode(F.array(split_fields(F.col("value")))).alias("_fields"))
    f = F.col("_fields")
    parsed = split.select(
        *keep,
        F.coalesce(F.size(f), F.lit(0)).alias("_n"),
        station_id_of(F.get(f, 0)).alias("station_id"),
        F.get(f, 1).alias("station_name"),
        strict_double(F.get(f, 2)).alias("lat"),
        strict_double(F.get(f, 3)).alias("lon"),
    )
    problem = (
        F.when(F.col("_n") < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("station_id").isNull(), F.lit(BAD_ID))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit(BAD_COORDINATE))
    )
    return parsed.select(*keep, *STATION_COLUMNS, problem.alias("problem"))


def station_problems(lines: DataFrame) -> DataFrame:
    """All station lines with ``problem`` set, repeated ids included.

    Every line of an id that more than one otherwise acceptable line claims is
    marked ``repeated_id``, not only the later ones. The copies per id are
    counted with a partial aggregation, so a heavily repeated id costs no more
    than any other.
    """
    typed = type_stations(lines)
    copies = (
        typed.where(F.col("problem").isNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    marked = typed.join(copies, "station_id", "left")
    problem = F.coalesce(F.col("problem"), F.when(F.col("_copies") > 1, F.lit(REPEATED_ID)))
    return marked.select(*lines.columns, *STATION_COLUMNS, problem.alias("problem"))


def station_line_check(lines: DataFrame) -> DataFrame:
    """The station lines that would stop the lookup, each with its first problem."""
    return station_problems(lines).where(F.col("problem").isNotNull())


@dataclass(frozen=True)
class StationLookup:
    """A checked one-row-per-station lookup and its size."""

    frame: DataFrame
    rows: int

    def join_side(self) -> DataFrame:
        """The lookup as the build side of a join: broadcast only while small."""
        if self.rows <= MAX_BROADCAST_STATIONS:
            return F.broadcast(self.frame)
        return self.frame


def load_station_lookup(lines: DataFrame) -> StationLookup:
    """Check the whole station file, then return the typed lookup.

    Runs one action that counts lines and problems together. Raises
    :class:`StationFileError` naming a few offending lines if any line is bad
    or any id is repeated.
    """
    problems = station_problems(lines)
    summary = problems.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("problem").isNotNull()).alias("bad"),
    ).first()
    if summary["bad"]:
        examples = (
            problems.where(F.col("problem").isNotNull())
            .select("value", "problem")
            .limit(5)
            .collect()
        )
        listed = "; ".join(f"{r['problem']}: {r['value']!r}" for r in examples)
        raise StationFileError(
            f"station file has {summary['bad']} bad line(s) of {summary['lines']}, e.g. {listed}"
        )
    frame = type_stations(lines).select(*STATION_COLUMNS)
    return StationLookup(frame=frame, rows=int(summary["lines"]))


def with_stat(stations: DataFrame, name: str, value: Column) -> DataFrame:
    """Set one named measure in the ``stats`` map (created if absent) as a double.

    An existing entry of the same name is replaced.
    """
    entry = F.create_map(F.lit(name), value.cast("double"))
    if "stats" not in stations.columns:
        return stations.withColumn("stats", entry)
    kept = F.map_filter(F.col("stats"), lambda k, _: k != F.lit(name))
    return stations.withColumn("stats", F.map_concat(kept, entry))


def stat(name: str) -> Column:
    """Read one named measure from the ``stats`` map; null when absent."""
    return F.try_element_at(F.col("stats"), F.lit(name))
