"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one language and one kind of page. Here each measure's limit
comes from the distribution of that measure in the document's own language and
source, kept as a mergeable quantile sketch. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A limit lies this many interquartile ranges beyond the nearer quartile. That is
# far outside a group's ordinary texts, so a clean group loses none of them.
FENCE = 3.0
# Groups with fewer usable documents take the sketch of their language, and small
# languages that of all documents.
MIN_GROUP = 200
# The rank error of a sketch falls as its size grows: 0.7 % for k = 400.
SKETCH_K = 400

# Per measure, the least interquartile range assumed. It keeps a group whose texts
# nearly all share one value from rejecting every other value.
MEASURES = {
    "mean_word_chars": 1.0,
    "symbol_share": 0.01,
    "upper_share": 0.03,
    "repeated_line_share": 0.15,
    "repeated_word_share": 0.1,
    "doubled_word_share": 0.05,
}


def _repeated_words(windows: Column, ranked: Column) -> Column:
    """Words inside windows that occur twice or more.

    ``windows`` holds the window hashes in text order and ``ranked`` the same with
    their positions, sorted, so that equal windows are neighbours.
    """
    repeated = F.filter(
        ranked, lambda w, k: (w.h == F.get(ranked, k - 1).h) | (w.h == F.get(ranked, k + 1).h)
    )
    starts = F.array_sort(F.transform(repeated, lambda w: w.i))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda at, i: F.struct(
            (i + WINDOW).alias("end"), (at.n + i + WINDOW - F.greatest(at.end, i)).alias("n")
        ),
        lambda at: at.n,
    )
    return F.coalesce(covered, F.lit(0)).cast("long")


def _chars_of(text: Column, others: str) -> Column:
    """Code points of a text without those in the pattern ``others``."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated passages of each text.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), words(F.col("text")).alias("words"))
    hashed = split.select(
        "*",
        F.expr(
            f"""if(size(words) < {WINDOW}, cast(array() as array<bigint>),
                   transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))))"""
        ).alias("windows"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # Only texts with some repeated window pay for sorting their windows.
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = F.when(
        has_repeats,
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    return hashed.select("*", ranked.alias("ranked")).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        _chars_of(F.col("text"), r"[\x20\x09-\x0D]+").alias("word_chars"),
        _chars_of(F.col("text"), r"[^#*$%&|<>]+").alias("n_symbols"),
        _chars_of(F.col("text"), r"[^\p{Lu}]+").alias("n_upper"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_doubled"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows"), F.col("ranked")).alias("n_repeat_words"),
    )


def _with_measures(counts: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole))

    return counts.select(
        "*",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_doubled", "n_words").alias("doubled_word_share"),
    )


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Lower and upper limit of each measure, for sketches with enough documents."""

    def quartile(measure: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.col(measure), F.lit(rank))

    quartiles = sketches.where(F.col("n") >= (MIN_GROUP if keys else 1)).select(
        *keys, *(F.struct(quartile(m, 0.25).alias("low"), quartile(m, 0.75).alias("high")).alias(m) for m in MEASURES)
    )
    bounds = []
    for measure, least in MEASURES.items():
        low, high = F.col(measure).low, F.col(measure).high
        reach = FENCE * F.greatest(high - low, F.lit(least))
        bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(measure))
    return quartiles.select(*keys, F.struct(*bounds).alias("limits"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The limits that hold for each language and source.

    One sketch per measure is built for each language and source, then merged into
    those of the languages and of all documents, which serve small groups. Returns
    ``(lang, source, limits)``, with null groups kept as groups.
    """
    fine = pinned(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *(F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_K)).alias(m) for m in MEASURES),
        )
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(F.col(m), F.lit(SKETCH_K)).alias(m) for m in MEASURES)]
    own = _limits(fine, ["lang", "source"]).withColumnsRenamed({"lang": "l", "source": "s", "limits": "own"})
    by_lang = _limits(fine.groupBy("lang").agg(*merged), ["lang"]).withColumnsRenamed({"lang": "k", "limits": "wide"})
    overall = _limits(fine.agg(*merged), []).withColumnRenamed("limits", "widest")
    return (
        fine.select("lang", "source")
        .join(own, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .join(by_lang, F.col("lang").eqNullSafe(F.col("k")), "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select("lang", "source", F.coalesce("own", "wide", "widest").alias("limits"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Count what each text holds and decide whether to keep it.

    Texts with under 20 words, or with over 30 % of their words in repeated 8-word
    windows, fail the base rules. The others are kept if every measure lies within
    the limits of their language and source. ``docs`` has ``doc_id``, ``text``,
    ``lang`` and ``source``; nulls in the last two form groups of their own. One row
    is returned per input row, repeated rows included.
    """
    counts = text_counts(docs).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    measured = _with_measures(pinned(counts))
    limits = pinned(adaptive_limits(measured.where(~F.col("base_failed")))).withColumnsRenamed(
        {"lang": "of_lang", "source": "of_source"}
    )
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = reduce(
        lambda a, b: a & b,
        (F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high")) for m in MEASURES),
    )
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return measured.join(limits, same_group, "left").select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        *MEASURES, "base_failed", kept.alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality decision for every document."""
    return judge_quality(read_table(spark, folder, "documents"))
