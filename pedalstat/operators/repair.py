"""Repairs of rejected journey lines whose fault is only their format.

Three faults are mended: an unquoted comma in the end station's name, numbers with outer
spaces or written as decimals (``300.0``), and dates written year first. Nothing is
guessed, so a line without an end station stays invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.dates import lenient_timestamp
from pedalstat.operators.ingest import JOURNEY_FIELDS, type_fields, with_fields

YEAR_FIRST = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})"
END_NAME, START_DATE = 6, 7


def day_first(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM`` at the start of a text as ``DD/MM/YYYY HH:MM``; other texts as they are.

    Only real dates and times are rewritten: there is no 30 February and no 24:00.
    """
    head = F.substring(text, 1, 16)
    is_real = head.rlike(YEAR_FIRST) & head.try_cast("timestamp_ntz").isNotNull()
    return F.when(is_real, F.regexp_replace(head, YEAR_FIRST, "$3/$2/$1 $4:$5")).otherwise(text)


def _rejoined_name(fields: Column) -> Column:
    """Fields with a comma-broken end station name put together again.

    The name is broken if the start date is not in its place but further on.
    """
    is_date = F.transform(fields, lambda f: lenient_timestamp(day_first(f)).isNotNull())
    moved_by = F.array_position(F.slice(is_date, START_DATE + 1, F.greatest(F.size(fields), F.lit(1))), True).cast("int")
    name = F.array_join(F.slice(fields, END_NAME, moved_by + 1), ",")
    joined = F.concat(
        F.slice(fields, 1, END_NAME - 1), F.array(name), F.slice(fields, moved_by + START_DATE, F.size(fields))
    )
    in_place = F.coalesce(F.get(is_date, START_DATE - 1), F.lit(False))
    return F.when(in_place | (moved_by == 0), fields).otherwise(joined)


def _mended(kind: str, text: Column) -> Column:
    if kind == "int":
        return F.regexp_replace(F.trim(text), r"\.0+\z", "")
    return day_first(text) if kind == "timestamp" else text


def repaired_journeys(rejects: DataFrame) -> DataFrame:
    """Rejected lines typed after repair; ``is_valid`` tells which can be loaded now."""
    split = with_fields(rejects, "_split")
    whole = split.select(*rejects.columns, F.explode(F.array(_rejoined_name(F.col("_split")))).alias("_whole"))
    fields = [_mended(kind, F.get("_whole", F.lit(i))) for i, (_, kind) in enumerate(JOURNEY_FIELDS)]
    # Missing fields would be nulls here, so short lines keep their own fields.
    fields = F.when(F.size("_whole") >= len(JOURNEY_FIELDS), F.array(*fields)).otherwise(F.col("_whole"))
    return type_fields(whole.select(*rejects.columns, F.explode(F.array(fields)).alias("_fields")))
