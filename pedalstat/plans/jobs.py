"""The batch jobs: copy, typing, projection, count, audited count and station report.

Each job has two entry points: ``*_job(spark, <paths>...)`` reads text files and
writes text folders, and ``run_*(lines, ...)`` does the same work on any DataFrame
of lines (for example the Parquet line tables). Outputs are sharded text folders
with no header and no order; an existing output folder is refused before any
work starts unless ``overwrite`` is set.

Plans, as Spark runs them (text sources with fewer partitions than cores first
get a round-robin exchange, see :func:`pedalstat.sources.lines.spread`):

- copy: scan -> write.
- typing: scan -> filter -> split/type -> Parquet write.
- projection: scan -> filter -> split/type -> filter -> render -> write.
- count: scan -> filter -> split/type -> partial count -> exchange on the
  station id -> final count, persisted (one row per station) -> render ->
  write, and the header-filtered line total from the same small aggregate.
- audited count and station report: the typed lines are reduced to a narrow
  frame (validity, start station, invalid line text), persisted, and used by two
  actions: writing the rejects, and one grouped count in which the null key
  gathers the invalid lines. Counts, the report and all counters come from that
  one small aggregate, so the journey lines are split and typed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.ingest import JOURNEY_COLUMNS, ingest, project_journeys, valid_journeys
from pedalstat.operators.render import count_line, journey_line
from pedalstat.operators.reports import report_from_counts
from pedalstat.operators.stations import StationLookup, load_station_lookup
from pedalstat.sources.lines import read_lines, refuse_existing, write_lines, write_rejects


@dataclass(frozen=True)
class IngestCounters:
    """Data-quality counters of one ingest.

    ``elements_added`` is counted before validation, so it equals
    ``total_elements``; ``elements_valid`` is the number of valid journeys.
    """

    total_elements: int
    elements_added: int
    elements_discarded: int
    elements_valid: int

    def as_dict(self) -> dict[str, int]:
        return asdict(self)


def run_copy(lines: DataFrame, output: str, overwrite: bool = False) -> None:
    """Copy every line verbatim, headers and blanks included."""
    refuse_existing(lines.sparkSession, output, overwrite=overwrite)
    write_lines(lines, output, "value", overwrite)


def typed_rows(lines: DataFrame) -> DataFrame:
    """Every line the header filter keeps: ``line_id`` (when the source has one), the nine typed columns and ``is_valid``."""
    ids = ["line_id"] if "line_id" in lines.columns else []
    return ingest(lines).select(*ids, *JOURNEY_COLUMNS, "is_valid")


def run_typing(lines: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write the typed and validated lines as a Parquet table."""
    refuse_existing(lines.sparkSession, output, overwrite=overwrite)
    mode = "overwrite" if overwrite else "errorifexists"
    typed_rows(lines).write.mode(mode).parquet(output)


def projected_journeys(lines: DataFrame) -> DataFrame:
    """Valid journeys as their seven output columns plus the rendered ``line``."""
    journeys = project_journeys(valid_journeys(ingest(lines)))
    return journeys.select("*", journey_line().alias("line"))


def run_projection(lines: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write ``rental_id,bike_id,start_station_id,start,end,end_station_id,duration`` per valid journey."""
    write_projection(projected_journeys(lines), output, overwrite)


def write_projection(projected: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write the ``line`` column of :func:`projected_journeys` rows as a text folder."""
    refuse_existing(projected.sparkSession, output, overwrite=overwrite)
    write_lines(projected, output, "line", overwrite)


def run_count(lines: DataFrame, output: str, overwrite: bool = False) -> int:
    """Write ``station_id,count`` per start station of valid journeys.

    Returns ``elements_added``, the lines that passed the header filter. It is
    taken from the same grouped count as the station counts (invalid lines
    form the null-key group), so it stays exact when tasks or stages are
    retried, which a counter updated before the shuffle would not.
    """
    refuse_existing(lines.sparkSession, output, overwrite=overwrite)
    keyed = _keyed_counts(_audit_frame(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = keyed.where(F.col("station_id").isNotNull())
        write_lines(counts.select(count_line().alias("line")), output, "line", overwrite)
        return _counters(keyed).elements_added
    finally:
        keyed.unpersist()


def _keyed_counts(audit: DataFrame) -> DataFrame:
    """Lines per start station, with the invalid lines under a null station id."""
    return audit.groupBy("station_id").agg(F.count(F.lit(1)).alias("journeys"))


def _audit_frame(lines: DataFrame) -> DataFrame:
    """Narrow per-line frame shared by the reject sink and the grouped count."""
    typed = ingest(lines)
    return typed.select(
        "is_valid",
        F.col("start_station_id").alias("station_id"),
        F.when(~F.col("is_valid"), F.col("value")).alias("value"),
    )


def _audited_counts(lines: DataFrame, rejects: str, overwrite: bool) -> tuple[DataFrame, DataFrame]:
    """Write the rejects, then return (per-station counts with the invalid group, persisted frames).

    The returned counts frame holds one row per start station plus one row
    with a null station id counting the invalid lines.
    """
    audit = _audit_frame(lines).persist(StorageLevel.MEMORY_AND_DISK)
    write_rejects(audit.where(~F.col("is_valid")), rejects, overwrite)
    keyed = _keyed_counts(audit).persist(StorageLevel.MEMORY_AND_DISK)
    return keyed, audit


def _counters(keyed: DataFrame) -> IngestCounters:
    row = keyed.agg(
        F.coalesce(F.sum("journeys"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("station_id").isNull(), F.col("journeys"))), F.lit(0)).alias("bad"),
    ).first()
    total, bad = int(row["total"]), int(row["bad"])
    return IngestCounters(total, total, bad, total - bad)


def run_audited_count(lines: DataFrame, output: str, rejects: str, overwrite: bool = False) -> IngestCounters:
    """Start-station counts, a verbatim reject folder and all four counters."""
    refuse_existing(lines.sparkSession, output, rejects, overwrite=overwrite)
    keyed, audit = _audited_counts(lines, rejects, overwrite)
    try:
        counts = keyed.where(F.col("station_id").isNotNull())
        write_lines(counts.select(count_line().alias("line")), output, "line", overwrite)
        return _counters(keyed)
    finally:
        keyed.unpersist()
        audit.unpersist()


def run_station_report(
    lines: DataFrame,
    stations: DataFrame | StationLookup,
    output: str,
    rejects: str,
    overwrite: bool = False,
) -> IngestCounters:
    """Station report lines ``id,name,lat,lon,count``, rejects and counters.

    The station file is checked as a whole first; a bad or repeated station
    line fails the job before anything is written.
    """
    spark = lines.sparkSession
    refuse_existing(spark, output, rejects, overwrite=overwrite)
    lookup = stations if isinstance(stations, StationLookup) else load_station_lookup(stations)
    keyed, audit = _audited_counts(lines, rejects, overwrite)
    try:
        counts = keyed.where(F.col("station_id").isNotNull())
        report = report_from_counts(counts, lookup)
        write_lines(report, output, "line", overwrite)
        return _counters(keyed)
    finally:
        keyed.unpersist()
        audit.unpersist()


def copy_job(spark: SparkSession, source: str | Sequence[str], output: str, overwrite: bool = False) -> None:
    """Copy every line of the journey extract files to a text folder."""
    run_copy(read_lines(spark, source, parsed=False), output, overwrite)


def typing_job(spark: SparkSession, source: str | Sequence[str], output: str, overwrite: bool = False) -> None:
    """Write every kept line of the extract files, typed and validated, as a Parquet table."""
    run_typing(read_lines(spark, source), output, overwrite)


def projection_job(spark: SparkSession, source: str | Sequence[str], output: str, overwrite: bool = False) -> None:
    """Write seven fields of each valid journey of the extract files."""
    run_projection(read_lines(spark, source), output, overwrite)


def count_job(spark: SparkSession, source: str | Sequence[str], output: str, overwrite: bool = False) -> int:
    """Count valid journeys per start station of the extract files; returns ``elements_added``."""
    return run_count(read_lines(spark, source), output, overwrite)


def audited_count_job(
    spark: SparkSession, source: str | Sequence[str], output: str, rejects: str, overwrite: bool = False
) -> IngestCounters:
    """The count job, keeping the rejected lines and all four counters."""
    return run_audited_count(read_lines(spark, source), output, rejects, overwrite)


def station_report_job(
    spark: SparkSession,
    source: str | Sequence[str],
    stations: str | Sequence[str],
    output: str,
    rejects: str,
    overwrite: bool = False,
) -> IngestCounters:
    """The audited count joined to the station file: name, position and count per station."""
    return run_station_report(read_lines(spark, source), read_lines(spark, stations), output, rejects, overwrite)
