"""Which station a name in the journeys means, by the letters that names have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.operators.stations import StationLookup


def letter_groups(name: Column) -> Column:
    """The distinct sequences of three characters in a name, without regard to case and punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    starts = F.when(F.length(plain) >= 3, F.sequence(F.lit(1), F.length(plain) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(plain, at, 3)))


def _telling(groups: Column, min_score: float) -> Column:
    """The rarest groups of a name, of which any match of the score must share one.

    If the name is the shorter of two, all but these are too few for the score.
    """
    return F.slice(groups, 1, F.size(groups) - F.greatest(F.ceil(F.size(groups) * min_score - 1e-9), F.lit(1)).cast("int") + 1)


def station_name_matches(conflicts: DataFrame, lookup: StationLookup, min_score: float = 0.7) -> DataFrame:
    """The station whose name is most like each conflicting name.

    ``conflicts`` has ``station_id`` and ``journey_name`` (see
    :func:`pedalstat.operators.fleet.station_name_conflicts`). The score of two names is the
    number of letter groups that they share, divided by the groups of the name with fewer.
    Ties go to the row's own station, then to the smallest id. If no score reaches
    ``min_score``, ``likely_station_id``, ``likely_name`` and ``score`` are null.

    Names are compared only if they share one of the rarest groups of either, which every
    match must, so common parts such as "street" don't bring all names together.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    stations = lookup.frame.select("station_id", "station_name", letter_groups(F.col("station_name")).alias("groups"))
    # Names of the same groups match alike, so they are looked up once.
    groups = letter_groups(F.col("journey_name"))
    name_key = F.array_join(F.array_sort(groups), "|").alias("name_key")
    rows = conflicts.select("station_id", "journey_name", name_key)
    names = conflicts.select(name_key, groups.alias("groups")).dropDuplicates(["name_key"])

    # Rare groups first. Groups that no station has come first of all.
    held = stations.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias("held"))

    def by_rarity(frame: DataFrame, key: str) -> DataFrame:
        ranked = frame.select(key, F.explode("groups").alias("group")).join(held, "group", "left")
        order = F.array_sort(F.collect_list(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "group")))
        return ranked.groupBy(key).agg(F.transform(order, lambda g: g["group"]).alias("groups"))

    asked = by_rarity(names, "name_key")
    known = by_rarity(stations, "station_id")

    def pairs(asked_groups: Column, known_groups: Column) -> DataFrame:
        left = asked.select("name_key", F.explode(asked_groups).alias("group"))
        return left.join(known.select("station_id", F.explode(known_groups).alias("group")), "group").select("name_key", "station_id")

    telling, every = _telling(F.col("groups"), min_score), F.col("groups")
    candidates = pairs(telling, every).union(pairs(every, telling)).distinct()
    shared = F.size(F.array_intersect("asked_groups", "groups"))
    scored = (
        candidates.join(asked.withColumnRenamed("groups", "asked_groups"), "name_key")
        .join(known, "station_id")
        .select("name_key", "station_id", (shared / F.least(F.size("asked_groups"), F.size("groups"))).alias("score"))
        .where(F.col("score") >= min_score)
    )
    # Of each name's best stations, the row's own one comes first.
    top = scored.groupBy("name_key").agg(F.max("score").alias("score"))
    best = scored.join(top, ["name_key", "score"]).groupBy("name_key", "score").agg(
        F.min("station_id").alias("smallest_id"), F.collect_set("station_id").alias("tied_ids")
    )
    own = F.array_contains("tied_ids", F.col("station_id"))
    matched = rows.join(best, "name_key", "left").select(
        "station_id", "journey_name", F.when(own, F.col("station_id")).otherwise(F.col("smallest_id")).alias("likely_station_id"), "score"
    )
    named = lookup.join_side().select(F.col("station_id").alias("likely_station_id"), F.col("station_name").alias("likely_name"))
    return matched.join(named, "likely_station_id", "left").select(
        "station_id", "journey_name", "likely_station_id", "likely_name", "score"
    )
