"""Quality of documents, judged by learned vectors of their words and letter groups.

Each word, each group of letters in it and each pair of neighbouring words has a vector.
The mean of a document's vectors says how likely each class is. All vectors are learned
from labelled documents; hashing keeps their number fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.language import summed
from pedalstat.llm.tables import read_table

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
# One more vector stands for the end of a text, so that its share tells the length.
END = BUCKETS
DIMENSIONS = 16
CLASSES = 2

# The classifier learns from about this many documents of each class, none of them longer.
SAMPLE_DOCUMENTS = 600
SAMPLE_CHARS = 20_000
ROUNDS = 5
STEP = 1.0

WORDS_AT_ONCE = 400_000
REMEMBERED_WORDS = 500_000
# A document of class 1 is predicted from this score on.
CUTOFF = 0.3


def word_hashes(words: list[str]) -> np.ndarray:
    """A number for each word, the same in every task."""
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), "uint64", len(words))


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which word has which group of letters, as two parallel arrays of numbers."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), dtype="<u4")
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, groups = [], []
    for n in GRAMS:
        if len(codes) < n:
            continue
        factors = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, n + 1)], dtype="uint64")
        mixed = np.lib.stride_tricks.sliding_window_view(codes.astype("uint64"), n) @ factors
        inside = owner[: len(mixed)] == owner[n - 1 :]
        owners.append(owner[: len(mixed)][inside])
        groups.append((mixed[inside] >> np.uint64(40)).astype("int64") % BUCKETS)
    return np.concatenate([*owners, np.zeros(0, "int64")]), np.concatenate([*groups, np.zeros(0, "int64")])


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """The features of neighbouring words. All words said twice in a row have the same one."""
    before, after = hashes[:-1], hashes[1:]
    mixed = (before * np.uint64(3) ^ after) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(before == after, 0, (mixed >> np.uint64(40)).astype("int64") % BUCKETS)


@dataclass
class Model:
    """What each feature says for each class, and for each class without any features."""

    votes: np.ndarray
    bias: np.ndarray


def softmax(x: np.ndarray) -> np.ndarray:
    """Chances of each class, from how much speaks for it."""
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _document_features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text and their shares of all of its features."""
    words = [t.split() for t in texts]
    distinct = sorted({w for t in words for w in t})
    number = {w: i for i, w in enumerate(distinct)}
    hashes = word_hashes(distinct)
    owner, group = letter_groups(distinct)
    order = np.argsort(owner, kind="stable")
    groups = np.split(group[order], np.searchsorted(owner[order], np.arange(1, len(distinct))))
    out = []
    for found in words:
        which = np.fromiter(map(number.__getitem__, found), "int64", len(found))
        whole = (hashes[which] % np.uint64(BUCKETS)).astype("int64")
        parts = [[END], whole, word_pairs(hashes[which]), *(groups[i] for i in which)]
        features, counts = np.unique(np.concatenate(parts).astype("int64"), return_counts=True)
        out.append((features, (counts / counts.sum()).astype("float32")))
    return out


def train(texts: list[str], classes: list[int], shares: list[float]) -> Model:
    """Learn the vectors by stochastic gradient descent, one document at a time.

    ``shares`` tells how common each class is outside the sample. Without texts, both
    classes are equally likely for every document.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype("float32")
    output, bias = np.zeros((DIMENSIONS, CLASSES), "float32"), np.zeros(CLASSES)
    documents = _document_features(texts)
    steps = ROUNDS * len(texts)
    for n in range(steps):
        if n % len(texts) == 0:
            order = rng.permutation(len(texts))
        i = order[n % len(texts)]
        features, weights = documents[i]
        mean = weights @ vectors[features]
        wrong = softmax(mean @ output + bias)
        wrong[classes[i]] -= 1
        rate = STEP * (1 - n / steps)
        back = (output @ wrong).astype("float32")
        # The most frequent feature takes a whole step, so that long texts teach as much as short ones.
        output -= (rate * np.outer(mean, wrong)).astype("float32")
        vectors[features] -= rate * np.outer(weights / weights.max(), back)
        bias -= 0.1 * rate * wrong
    if texts:
        drawn = np.bincount(classes, minlength=CLASSES) / len(texts)
        bias += np.log(np.maximum(shares, 1e-6)) - np.log(np.maximum(drawn, 1e-6))
    return Model(vectors @ output, bias)


class Scorer:
    """Scores texts, remembering what the words it has seen say."""

    def __init__(self, model: Model):
        # With two classes, only what speaks for the second one more than for the first matters.
        self.votes = model.votes[:, 1] - model.votes[:, 0]
        self.bias = model.bias[1] - model.bias[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.hashes = np.zeros(0, "uint64")
        self.sums, self.sizes = np.zeros(0), np.zeros(0)

    def _look_up(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(set(words))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            hashes = word_hashes(new)
            owner, group = letter_groups(new)
            whole = self.votes[(hashes % np.uint64(BUCKETS)).astype("int64")]
            self.hashes = np.concatenate([self.hashes, hashes])
            self.sums = np.concatenate([self.sums, whole + np.bincount(owner, self.votes[group], len(new))])
            self.sizes = np.concatenate([self.sizes, 1 + np.bincount(owner, minlength=len(new))])
        return np.fromiter(map(self.known.__getitem__, words), "int64", len(words))

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """The chance of class 1 for each text, given as its words."""
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        which = self._look_up([w for t in texts for w in t])
        inside = text[1:] == text[:-1]
        pairs, owner = self.votes[word_pairs(self.hashes[which])[inside]], text[1:][inside]
        found = np.stack([self.sums[which], self.sizes[which]], axis=1)
        total = summed(text, found, len(texts)) + summed(owner, np.stack([pairs, np.ones(len(pairs))], axis=1), len(texts))
        margin = self.bias + (total[:, 0] + self.votes[END]) / (total[:, 1] + 1)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Fit the classifier to a bounded sample of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, 0 or 1;
    rows with anything else aren't used. About ``SAMPLE_DOCUMENTS`` documents of each class
    are drawn from the labels for which ``usable`` holds, leaving out texts of more than
    ``SAMPLE_CHARS`` characters.
    """
    labelled = labels.where(usable & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int")).distinct()
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    limit = F.lit(0.0)
    for quality, n in counts.items():
        limit = F.when(F.col("quality") == quality, SAMPLE_DOCUMENTS / n).otherwise(limit)
    short = docs.where(F.char_length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    sample = (
        short.join(F.broadcast(labelled.where(chance < limit)), "doc_id")
        .orderBy(chance, "doc_id", "text", "quality")
        .limit(2 * CLASSES * SAMPLE_DOCUMENTS)
        .collect()
    )
    total = sum(counts.values())
    shares = [counts.get(c, 0) / total if total else 0.5 for c in range(CLASSES)]
    return train([r.text for r in sample], [r.quality for r in sample], shares)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the chance that a document is good, and ``predicted``, 1 or 0.

    Only ``text`` is looked at, from start to end. Null and empty texts are scored as
    texts without a word. Columns of those names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for batch in batches:
            out, waiting, held = [np.zeros(0)], [], 0
            for text in batch:
                waiting.append(text.split() if text else [])
                held += len(waiting[-1])
                if held >= WORDS_AT_ONCE:
                    out.append(scorer.score(waiting))
                    waiting, held = [], 0
            if waiting:
                out.append(scorer.score(waiting))
            yield pd.Series(np.concatenate(out))

    rest = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*rest, scored("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= CUTOFF, 1).otherwise(0)
    )


def in_held_out_fifth() -> Column:
    """Whether a document is kept from learning, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"), ~in_held_out_fifth())
    return score_quality(docs.select("doc_id", "text", in_held_out_fifth().alias("held_out")), model).drop("text")
