"""Passages that documents share, found by chaining and aligning common word seeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table, stored, words
from pedalstat.session import new_work_folder, remove_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 50
# Of so many shingles in a row, the one with the least hash is a seed. Equal stretches
# of SEED_WINDOW + SHINGLE_WORDS - 1 words therefore have a seed in common. Passages that
# are alike enough have 20 equal shingles in a row, so two common seeds at least.
SEED_WINDOW = 10
# A longer stretch of different words ends a passage.
MAX_BREAK = 12
# Words are compared so far beyond the outermost common seeds.
REACH = MIN_WORDS + MAX_BREAK
# A seed with more than this share of all rows is joined apart, so that no task gets all
# of its rows. There are fewer than 1 / COMMON_SHARE such seeds, few enough to broadcast.
COMMON_SHARE = 1 / 10_000
# Buckets of keys, of which those with a common one stand out.
BUCKETS = 1 << 16
# Equal stretches of MIN_WORDS words hold a run of so many that starts at a seed.
RUN_WORDS = MIN_WORDS - SEED_WINDOW + 1
# The outermost common seeds of a stretch of MIN_WORDS words are so many words apart.
APART = (MIN_WORDS // 2, MIN_WORDS)
# An odd factor and its inverse, both modulo 2 ** 64, for hashes of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def run_hashes(found: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by the place of their first word."""
    if len(found) < size:
        return np.zeros(0, dtype="uint64")
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), "uint64", len(found))
    factors = np.full(len(found), FACTOR, dtype="uint64").cumprod()
    sums = np.r_[np.zeros(1, dtype="uint64"), (each * factors).cumsum()]
    # Dividing by the first word's factor makes equal runs alike wherever they stand.
    runs = (sums[size:] - sums[:-size]) * np.full(len(sums) - size, INVERSE, dtype="uint64").cumprod()
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(FACTOR)
    return runs ^ (runs >> np.uint64(29))


def seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds; short texts have none."""
    found = text.lower().split()
    if len(found) < MIN_WORDS:
        return np.zeros(0, dtype="int64"), np.zeros(0, dtype="int32")
    hashes = run_hashes(found, SHINGLE_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(hashes, SEED_WINDOW).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return hashes[places].view("int64"), places.astype("int32")


def _seed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            found = [seeds(t) for t in part["text"]]
            yield pd.DataFrame(
                {
                    "seed": np.concatenate([s for s, _ in found]),
                    "doc": np.repeat(part["doc_id"].to_numpy(), [len(s) for s, _ in found]),
                    "at": np.concatenate([p for _, p in found]),
                }
            )


def chains(later: np.ndarray, earlier: np.ndarray) -> list[list[int]]:
    """Chains of matches that come in the same order in both documents.

    A match is worth ``REACH + 1`` words; going on from one to the next costs the words
    between them, the mean of both documents. Since that cost is a difference of
    positions, the best match to go on from is a prefix maximum, kept in a Fenwick tree.
    Returns lists of match numbers, the best chains first, no match in two of them.
    """
    order = np.lexsort((-earlier, later))
    ranks = np.unique(earlier, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    best, previous = {}, {}
    for i in order.tolist():
        place = (int(later[i]) + int(earlier[i])) / 2
        top, at = (-np.inf, -1), int(ranks[i]) - 1
        while at > 0:
            top = max(top, tree[at])
            at &= at - 1
        gain = top[0] - place
        best[i] = REACH + 1 + max(0.0, gain)
        previous[i] = top[1] if gain > 0 else -1
        value, at = (best[i] + place, i), int(ranks[i])
        while at <= size:
            tree[at] = max(tree[at], value)
            at += at & -at
    out, used = [], set()
    for i in sorted(best, key=lambda i: (-best[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = previous[i]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


CHAINS = "later long, earlier long, number int, later_at array<int>, earlier_at array<int>"


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for pair in batch.itertuples(index=False):
            later, earlier = np.asarray(pair.later_at), np.asarray(pair.earlier_at)
            for number, chain in enumerate(chains(later, earlier)):
                rows.append((pair.later, pair.earlier, number, later[chain], earlier[chain]))
        yield pd.DataFrame(rows, columns=["later", "earlier", "number", "later_at", "earlier_at"])


def _past_changes(later: list[str], earlier: list[str], i: int, j: int, step: int, ends: tuple[int, int]) -> tuple[int, int] | None:
    """Where equal words go on after up to ``MAX_BREAK`` changed ones, the fewest first.

    As many equal words have to follow as were changed, so that chance doesn't lengthen
    passages. ``ends`` are the first places out of bounds.
    """
    room_i, room_j = (ends[0] - i) * step, (ends[1] - j) * step
    for size in range(1, min(MAX_BREAK, max(room_i, room_j)) + 1):
        for other in range(size, -1, -1):
            for a, b in ((size, other), (other, size)):
                if a + size > room_i or b + size > room_j:
                    continue
                x, y = i + a * step, j + b * step
                if later[x] == earlier[y] and all(later[x + k * step] == earlier[y + k * step] for k in range(1, size)):
                    return x, y
    return None


def _pair_words(partner: np.ndarray, later: list[str], earlier: list[str], last: tuple[int, int], ends: tuple[int, int], step: int) -> tuple[int, int]:
    """Pair words onward from the pair ``last``, past changed ones; returns the last pair."""
    i, j = last[0] + step, last[1] + step
    while (ends[0] - i) * step > 0 and (ends[1] - j) * step > 0:
        if later[i] != earlier[j]:
            found = _past_changes(later, earlier, i, j, step, ends)
            if found is None:
                break
            i, j = found
        partner[i], last = j, (i, j)
        i, j = i + step, j + step
    return last


def _runs(partner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of paired words: their starts in both lists and their sizes."""
    # Where seeds overlap an insertion, partners may cross; only rising ones stay.
    paired = np.flatnonzero(partner >= 0)
    paired = paired[partner[paired] > np.maximum.accumulate(np.r_[-1, partner[paired]])[:-1]]
    to = partner[paired]
    first = np.flatnonzero(np.r_[True, (np.diff(paired) != 1) | (np.diff(to) != 1)][: len(paired)])
    return paired[first], to[first], np.diff(np.r_[first, len(paired)])


def _alike(at: np.ndarray, to: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest stretches of runs that are long and alike enough, none in two of them."""
    common = np.r_[0, np.maximum(size - SHINGLE_WORDS + 1, 0).cumsum()]
    waiting = [(0, len(at))]
    while waiting:
        low, high = waiting.pop()
        best = (0, 0, 0, 0.0)
        for n in range(low, high):
            if at[high - 1] + size[high - 1] - at[n] < max(MIN_WORDS, best[0] + 1):
                break
            here = at[n:high] + size[n:high] - at[n]
            there = to[n:high] + size[n:high] - to[n]
            same = common[n + 1 : high + 1] - common[n]
            share = same / np.maximum(here + there - 2 * (SHINGLE_WORDS - 1) - same, 1)
            good = np.flatnonzero((np.minimum(here, there) >= MIN_WORDS) & (share >= SIMILARITY))
            if len(good) and here[good[-1]] > best[0]:
                best = (int(here[good[-1]]), n, n + int(good[-1]), float(share[good[-1]]))
        length, n, m, share = best
        if length:
            yield int(at[n]), int(at[m] + size[m]), int(to[n]), int(to[m] + size[m]), share
            waiting += [(low, n), (m + 1, high)]


def aligned(later: list[str], earlier: list[str], anchors: list[tuple[int, int]]) -> list[tuple[int, int, int, int, float]]:
    """Passages of two word lists along a chain of common seeds.

    Words are paired while they are equal, onward from each seed and back from the next,
    then past changed words between and beyond these runs. A passage ends where
    ``MAX_BREAK`` words find no partner. Returns the start and end in both lists and the
    share of common shingles, for passages that are long and alike enough.
    """
    partner = np.full(len(later), -1)
    for n, (a, b) in enumerate(anchors):
        before = anchors[n - 1] if n else (-1, -1)
        i, j = a, b
        while i >= 0 and j >= 0 and i > before[0] and j > before[1] and partner[i] < 0 and later[i] == earlier[j]:
            partner[i] = j
            i, j = i - 1, j - 1
        after = anchors[n + 1] if n + 1 < len(anchors) else (len(later), len(earlier))
        i, j = a + 1, b + 1
        while i < after[0] and j < after[1] and later[i] == earlier[j]:
            partner[i] = j
            i, j = i + 1, j + 1
    at, to, size = _runs(partner)
    if not len(at):
        return []
    starts = [*zip(at.tolist(), to.tolist(), strict=True), (len(later), len(earlier))]
    ends = [(-1, -1), *zip((at + size - 1).tolist(), (to + size - 1).tolist(), strict=True)]
    partner[:] = -1
    for i, j, n in zip(at, to, size, strict=True):
        partner[i : i + n] = np.arange(j, j + n)
    for n, (end, start) in enumerate(zip(ends, starts, strict=True)):
        if n:
            end = _pair_words(partner, later, earlier, end, start, 1)
        if n < len(at):
            _pair_words(partner, later, earlier, start, end, -1)
    at, to, size = _runs(partner)
    apart = np.maximum(at[1:] - at[:-1], to[1:] - to[:-1]) - size[:-1] >= MAX_BREAK + 1
    cuts = np.flatnonzero(apart) + 1
    return [p for part in zip(*(np.split(x, cuts) for x in (at, to, size)), strict=True) for p in _alike(*part)]


PASSAGES = "doc_id long, start int, end int, other_id long, other_start int, other_end int, similarity double"


def _aligned_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            anchors = list(zip((r.later_at - r.later_from).tolist(), (r.earlier_at - r.earlier_from).tolist(), strict=True))
            for a, b, c, d, share in aligned(r.later_words.split(" "), r.earlier_words.split(" "), anchors):
                rows.append(
                    (r.later, a + r.later_from, b + r.later_from, r.earlier, c + r.earlier_from, d + r.earlier_from, share)
                )
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in PASSAGES.split(", ")])


def _by_way_of[T](rows: DataFrame, purpose: str, use: Callable[[DataFrame], T]) -> T:
    """What ``use`` makes and stores of rows that are themselves stored only meanwhile."""
    spark, folder = rows.sparkSession, new_work_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    used = use(spark.read.parquet(folder))
    remove_folder(spark, folder)
    return used


def _with_ends(held: DataFrame, **more: Column) -> DataFrame:
    """Rows of the keys that several documents hold, with each key's first and last row.

    ``more`` names further aggregates over all rows of a key.
    """
    row = F.struct("doc", "at")
    ends = {"first": F.min(row), "last": F.max(row), "n": F.count("*"), **more}
    least = held.count() * COMMON_SHARE
    # A common key lies in a busy bucket, so only the keys of those buckets are counted.
    bucket = F.pmod("seed", F.lit(BUCKETS)).alias("bucket")
    busy = F.broadcast(held.groupBy(bucket).count().where(F.col("count") > least).select("bucket"))
    counted = held.join(busy, bucket == F.col("bucket"), "left_semi").groupBy("seed")
    common = F.broadcast(pinned(counted.agg(*(x.alias(name) for name, x in ends.items())).where(F.col("n") > least)))
    others = held.join(common.select("seed"), "seed", "left_anti")
    same = Window.partitionBy("seed")
    others = others.select("*", *(x.over(same).alias(name) for name, x in ends.items()))
    return others.unionByName(held.join(common, "seed")).where("first.doc < last.doc")


def _rows_of(docs: list[int], columns: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    """One frame of the rows that several documents have."""
    sizes = [len(x) for x in next(iter(columns.values()))]
    joined = {name: np.concatenate(parts) if parts else [] for name, parts in columns.items()}
    return pd.DataFrame({"doc": np.repeat(np.array(docs, dtype="int64"), sizes), **joined})


def _long_stretches(places: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Seeds in stretches where every seed is shared, long enough for a passage."""
    least = MIN_WORDS - SHINGLE_WORDS + 2 - 2 * SEED_WINDOW
    cuts = np.flatnonzero(np.diff(places) > SEED_WINDOW) + 1
    runs = zip(np.split(places, cuts), np.split(often, cuts), strict=True)
    return np.concatenate([places[:0], *(run for run, many in runs if many.any() and run[-1] - run[0] >= least)])


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["places"] = [_long_stretches(p, o) for p, o in zip(batch["places"], batch["often"], strict=True)]
        yield batch.loc[batch["places"].map(len) > 0, ["doc", "places", "spans"]]


def _uncovered(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray | None) -> np.ndarray:
    """Which stretches lie in none of the spans."""
    left = np.ones(len(starts), dtype=bool)
    for a, b in spans if spans is not None else ():
        left &= (starts < a) | (ends > b)
    return left


def _seed_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of shared seeds as far apart as the outermost ones of a short passage.

    A pair is ``open`` if the words between lie in no passage found so far. Pairs of seeds
    that few documents hold are left out: those documents are compared already. Text that
    repeats itself gives each pair once.
    """
    for batch in batches:
        docs, columns = [], {"seed": [], "at": [], "to": [], "open": []}
        for doc, at, often, seed, spans in batch[["doc", "places", "often", "seeds", "spans"]].itertuples(index=False):
            low, high = (np.searchsorted(at, at + d, side) for d, side in zip(APART, ("left", "right"), strict=True))
            one = np.repeat(np.arange(len(at)), high - low)
            two = np.arange(len(one)) - np.repeat((high - low).cumsum() - high, high - low)
            some = often[one] | often[two]
            one, two = one[some], two[some]
            keys = (seed[one] * np.int64(3)) ^ seed[two]
            once = np.unique(keys, return_index=True)[1]
            one, two = one[once], two[once]
            docs.append(doc)
            found = keys[once], at[one], at[two], _uncovered(at[one], at[two] + SHINGLE_WORDS, spans)
            for column, values in zip(columns.values(), found, strict=True):
                column.append(values)
        yield _rows_of(docs, columns)


def _seed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the runs of words that start at a seed, and whether they are ``open``.

    An equal stretch of ``MIN_WORDS`` words has a seed in its first ``SEED_WINDOW`` places,
    and so a whole run of ``RUN_WORDS``. A run is open if such a stretch around it lies in no
    passage found so far.
    """
    for batch in batches:
        docs, columns = [], {"seed": [], "at": [], "open": []}
        for row in batch.itertuples(index=False):
            found = row.text.lower().split()
            last = len(found) - MIN_WORDS
            places = row.places[row.places + RUN_WORDS <= len(found)]
            left = np.ones(last + 1, dtype=bool)
            for a, b in row.spans if row.spans is not None else ():
                left[a : max(a, b - MIN_WORDS + 1)] = False
            before = np.r_[0, left.cumsum()]
            docs.append(row.doc)
            columns["seed"].append(run_hashes(found, RUN_WORDS)[places].view("int64"))
            columns["at"].append(places)
            columns["open"].append(before[np.minimum(places, last) + 1] > before[np.maximum(places - SEED_WINDOW + 1, 0)])
        yield _rows_of(docs, columns)


def _spread_out(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows to keep so that the runs of each key cover the same words.

    Text that repeats itself holds one run of words at very many places. Of those, the last
    one stays, and each that begins after the one kept before ends.
    """
    kept, ends = np.ones(len(keys), dtype=bool), {}
    last = dict(zip(keys.tolist(), places.tolist(), strict=True))
    for n, (key, at) in enumerate(zip(keys.tolist(), places.tolist(), strict=True)):
        if at >= ends.get(key, 0):
            ends[key] = at + MIN_WORDS
        else:
            kept[n] = at == last[key]
    return kept


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of all runs of ``MIN_WORDS`` words that hold one of the seed runs."""
    for batch in batches:
        docs, columns = [], {"seed": [], "at": []}
        for row in batch.itertuples(index=False):
            hashes = run_hashes(row.text.lower().split(), MIN_WORDS).view("int64")
            around = np.asarray(row.places)[:, None] - np.arange(SEED_WINDOW)
            places = np.unique(around[(around >= 0) & (around < len(hashes))])
            kept = _spread_out(hashes[places], places)
            docs.append(row.doc)
            columns["seed"].append(hashes[places][kept])
            columns["at"].append(places[kept])
        yield _rows_of(docs, columns)


def _compared(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages of linked documents."""
    pairs = (
        links.groupBy("later", "earlier")
        .agg(F.array_sort(F.collect_set(F.struct("later_at", "earlier_at"))).alias("matches"))
        .where(F.size("matches") > 1)
        .select("later", "earlier", "matches.later_at", "matches.earlier_at")
    )
    chained = pinned(pairs.mapInPandas(_chained, CHAINS))

    # Both documents' words around a chain are cut out in one pass over the texts.
    def side(name: str) -> Column:
        at = F.col(f"{name}_at")
        start = F.greatest(at[0] - REACH, F.lit(0))
        return F.struct(
            F.lit(name).alias("side"), F.col(name).alias("doc"), start.alias("from"),
            (F.element_at(at, -1) + SHINGLE_WORDS + REACH - start).alias("size"),
        )

    wanted = chained.select("*", F.explode(F.array(side("later"), side("earlier"))).alias("cut")).select("*", "cut.*")
    # With one blank before each word, words are counted without splitting a text for each cut.
    spaced = texts.select("doc_id", F.concat(F.lit(" "), F.array_join(words(F.lower("text")), " ")).alias("spaced"))
    before = "substring_index(spaced, ' ', from + 1)"
    cut_out = F.expr(f"substring_index(substring(spaced, length({before}) + 2), ' ', size)")
    cut = wanted.join(spaced, F.col("doc") == F.col("doc_id")).select(
        "later", "earlier", "number", "later_at", "earlier_at", "side", "from",
        cut_out.alias("words"),
    )

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col(column))).alias(f"{name}_{column}")

    both = cut.groupBy("later", "earlier", "number").agg(
        F.first("later_at").alias("later_at"), F.first("earlier_at").alias("earlier_at"),
        of("later", "from"), of("earlier", "from"), of("later", "words"), of("earlier", "words"),
    )
    return both.mapInPandas(_aligned_rows, PASSAGES)


def _shared_places(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Each document's shared seeds in order, with the passages found in it so far."""
    seed = F.struct("at", (F.col("n") > 3).alias("often"), "seed")
    spans = found.groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set(F.array("start", "end")).alias("spans"))
    places = shared.groupBy("doc").agg(F.array_sort(F.collect_set(seed)).alias("all"))
    return places.join(spans, F.col("doc") == F.col("found_in"), "left").select(
        "doc", F.col("all.at").alias("places"), F.col("all.often").alias("often"), F.col("all.seed").alias("seeds"), "spans"
    )


def _edited_links(places: DataFrame) -> DataFrame:
    """Links for edited passages of which all seeds are first and last held elsewhere.

    Two seeds that stand about a passage apart are seldom both held by a document that
    doesn't have the passage. They link documents to the first one that holds both.
    """
    pairs = places.mapInPandas(_seed_pairs, "seed long, doc long, at int, to int, open boolean")
    ends = _by_way_of(
        pairs.select("seed", "doc", F.struct("at", "to").alias("at"), "open"), "pairs",
        lambda held: stored(_with_ends(held).where("open and doc > first.doc").select("doc", "at", "first"), "edited"),
    )
    return ends.select(F.col("doc").alias("later"), F.col("first.doc").alias("earlier"), F.explode(F.array(
        *(F.struct(F.col(f"at.{x}").alias("later_at"), F.col(f"first.at.{x}").alias("earlier_at")) for x in ("at", "to"))
    )).alias("match")).select("later", "earlier", "match.*")


def _unseen_places(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Where documents may have equal passages that aren't found yet.

    Where all seeds of a stretch are shared, runs of words that start at them tell.
    """
    runs = (
        places.mapInPandas(_stretch_rows, "doc long, places array<int>, spans array<array<int>>")
        .join(texts, F.col("doc") == F.col("doc_id"))
        .select("doc", F.col("text").cast("binary").alias("text"), "places", "spans")
        .mapInPandas(_seed_runs, "seed long, doc long, at int, open boolean")
    )

    def unseen(runs: DataFrame) -> DataFrame:
        ends = _with_ends(runs, last_open=F.max(F.when(F.col("open"), F.col("doc")))).where("last_open > first.doc")
        return stored(ends.groupBy("doc").agg(F.collect_set("at").alias("places")), "unseen")

    return _by_way_of(runs, "runs", unseen)


def _equal_links(unseen: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Links for equal passages of which all seeds are first and last held elsewhere.

    Each run of ``MIN_WORDS`` words around the unseen places links its documents to the first
    one that has the same.
    """
    spans = found.groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set(F.array("start", "end")).alias("spans"))
    windows = stored(
        unseen.join(texts, F.col("doc") == F.col("doc_id"))
        .select("doc", F.col("text").cast("binary").alias("text"), "places")
        .mapInPandas(_window_rows, "seed long, doc long, at int"),
        "windows",
    )
    covered = F.expr(f"exists(spans, s -> s[0] <= at and at + {MIN_WORDS} <= s[1])")
    left = _with_ends(windows).where("doc > first.doc").join(spans, F.col("doc") == F.col("found_in"), "left")
    # The first and the last shingle of the run stand for it.
    return left.where(F.col("spans").isNull() | ~covered).select(
        F.col("doc").alias("later"), F.col("first.doc").alias("earlier"),
        F.explode(F.array(F.lit(0), F.lit(MIN_WORDS - SHINGLE_WORDS))).alias("further"), "at", "first",
    ).select("later", "earlier", (F.col("at") + F.col("further")).alias("later_at"), (F.col("first.at") + F.col("further")).alias("earlier_at"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A-Z are lower-cased,
    words end at ASCII white space, and passages may differ in single words: 80 % of their
    5-word shingles are common. At its ends a passage goes on past changed words if as many
    equal ones follow. Returns ``doc_id``, the passage's first word ``start`` and
    the ``end`` after its last, the same for the document with the smaller id that shares
    it (``other_id``, ``other_start``, ``other_end``), and ``similarity``.

    Each seed links its documents to the first and the last one that hold it, so a passage
    in very many documents gives a few links for each, not one for each pair. Equal
    passages made of such common parts are then linked by whole runs of 50 words. Rows
    with one doc_id are one document. Null, empty and short texts share nothing.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text"))
    found = texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _seed_rows, "seed long, doc long, at int"
    )
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "shared")
    _by_way_of(found, "seeds", lambda held: _with_ends(held).write.parquet(folder))
    shared = spark.read.parquet(folder)
    links = shared.select(
        F.explode(
            F.expr(
                """filter(array(
                     struct(doc as later, first.doc as earlier, at as later_at, first.at as earlier_at),
                     struct(last.doc as later, doc as earlier, last.at as later_at, at as earlier_at)),
                   (x, i) -> x.earlier < x.later and (i = 0 or doc > first.doc))"""
            )
        ).alias("link")
    ).select("link.*")
    near = pinned(_compared(links, texts))

    def missing_links(places: DataFrame) -> tuple[DataFrame, DataFrame]:
        # The seeds aren't read again once each document has its own.
        remove_folder(spark, folder)
        return _edited_links(places), _unseen_places(places, texts)

    edited, unseen = _by_way_of(_shared_places(shared, near), "places", missing_links)
    return near.unionByName(_compared(edited.unionByName(_equal_links(unseen, near, texts)), texts))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document holds too.

    ``passages`` is as :func:`shared_passages` returns it. All columns stay; ``n_chars``, if
    there, is counted anew for texts that are cut. Documents of which no word is left go.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("cut_doc"), "spans")
    # Each piece is one word with the white space before it.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    kept = F.filter(pieces, lambda _, i: ~F.exists(F.col("spans"), lambda s: (s.start <= i) & (i < s.end)))
    uncut = F.col("spans").isNull()
    marked = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("cut_doc"), "left")
    marked = marked.select("doc", "spans", F.when(uncut, F.col("doc.text")).otherwise(F.array_join(kept, "")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(uncut, F.col("doc.n_chars")).otherwise(F.char_length("text"))
    return marked.where(uncut | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(new[c].alias(c) if c in new else F.col(f"doc.{c}") for c in docs.columns)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages that documents share with earlier ones."""
    return shared_passages(read_table(spark, folder, "documents"))
