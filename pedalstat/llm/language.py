"""Language of each word in mixed-language text, by a linear-chain random field.

A word's letters (affixes and other n-grams, and the lists of each language's common
words) speak for the languages, and learned transitions say how readily a text goes on
in another one. Forward and backward passes over a text give each word's languages;
together they name the document's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.tables import read_table

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
LEXICON_WORDS = 500

# The classifier learns from about this many labelled documents of each language, and
# from this many of their words at most.
SAMPLE_DOCUMENTS = 150
SAMPLE_WORDS = 400_000
ROUNDS = 30

WORDS_AT_ONCE = 150_000
REMEMBERED_WORDS = 500_000


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


@dataclass
class Model:
    """Weights of letter groups and lexicons for each language, and of transitions."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which word has which feature, as two parallel arrays."""
        sizes = np.fromiter(map(len, words), dtype="int64", count=len(words)) + 2
        codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), dtype="<u4").astype("uint64")
        word = np.repeat(np.arange(len(words)), sizes)
        owners, found = [], []
        for n in GRAMS:
            ends = len(codes) - n + 1
            if ends <= 0:
                continue
            mixed = np.full(ends, n, dtype="uint64")
            for i in range(n):
                mixed = (mixed ^ codes[i : ends + i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            inside = word[:ends] == word[n - 1 :]
            owners.append(word[:ends][inside])
            found.append((mixed[inside] % np.uint64(BUCKETS)).astype("int64"))
        listed = [(i, BUCKETS + self.lexicon[w]) for i, w in enumerate(words) if w in self.lexicon]
        pairs = np.array(listed, dtype="int64").reshape(-1, 2)
        return np.concatenate([*owners, pairs[:, 0]]), np.concatenate([*found, pairs[:, 1]])

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for each language; words without letters have none."""
        owner, feature = self.features(words)
        return summed(owner, self.weights[feature], len(words)) * np.fromiter(map(bool, words), "bool", len(words))[:, None]


def summed(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows with each index."""
    return np.stack([np.bincount(index, rows[:, k], minlength=size) for k in range(rows.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray):
    """Forward and backward messages at each word, both scaled to sum to one.

    All texts lie in one stream; ``starts`` marks their first words, where nothing is
    carried over. The stream is cut into equal stretches that are worked through side by
    side: once to learn what each stretch makes of any message, then, with the message
    that reaches it known, to fill in its words. That is exact, and takes as many steps
    for one long text as for many short ones.
    """
    words, labels = scores.shape
    width = int(np.ceil(np.sqrt(words)))
    count = -(-words // width)
    padded = np.zeros((count * width, labels))
    padded[:words] = np.exp(scores - scores.max(axis=1, keepdims=True))
    padded[words:] = 1.0
    seen = padded.reshape(count, width, labels)
    first = np.ones(count * width, dtype=bool)
    first[:words] = starts
    first = first.reshape(count, width)
    move, reset = np.exp(transitions), np.full((labels, labels), 1.0 / labels)

    whole = np.broadcast_to(np.eye(labels), (count, labels, labels)).copy()
    for t in range(width):
        whole = np.where(first[:, t, None, None], whole @ reset, whole @ move) * seen[:, t, None, :]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    into, back = np.full((count, labels), 1.0 / labels), np.ones((count, labels))
    for c in range(1, count):
        into[c] = into[c - 1] @ whole[c - 1]
        into[c] /= into[c].sum()
    for c in range(count - 1, 0, -1):
        back[c - 1] = whole[c] @ back[c]
        back[c - 1] /= back[c - 1].sum()

    forward, backward = np.empty_like(seen), np.empty_like(seen)
    for t in range(width):
        into = np.where(first[:, t, None], 1.0 / labels, into @ move) * seen[:, t]
        into /= into.sum(axis=1, keepdims=True)
        forward[:, t] = into
    for t in range(width - 1, -1, -1):
        backward[:, t] = back
        back = back * seen[:, t]
        back = np.where(first[:, t, None], back.sum(axis=1, keepdims=True), back @ move.T)
        back /= back.sum(axis=1, keepdims=True)
    return forward.reshape(-1, labels)[:words], backward.reshape(-1, labels)[:words]


def posteriors(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's chance of each language, given its whole text."""
    forward, backward = forward_backward(scores, starts, transitions)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _mixed_texts(texts: list[list[str]], labels: list[int], rng) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labelled stretches of all texts, shuffled and joined into mixed-language texts."""
    stretches = []
    for words, label in zip(texts, labels, strict=True):
        at = 0
        while at < len(words):
            size = int(rng.integers(5, 40))
            stretches.append((words[at : at + size], label))
            at += size
    rng.shuffle(order := np.arange(len(stretches)))
    stream, truth, starts = [], [], []
    for n, i in enumerate(order):
        words, label = stretches[i]
        if len(stream) >= SAMPLE_WORDS:
            break
        stream += words
        truth += [label] * len(words)
        starts += [n % 8 == 0] + [False] * (len(words) - 1)
    return stream, np.array(truth), np.array(starts)


def train(texts: list[str], langs: list[str]) -> Model:
    """Fit the field to labelled texts by gradient ascent on its likelihood."""
    languages = sorted(set(langs))
    labels = [languages.index(x) for x in langs]
    words = [[w for w in map(_letters, t.lower().split()) if w] for t in texts]
    counts: list[Counter] = [Counter() for _ in languages]
    for found, label in zip(words, labels, strict=True):
        counts[label].update(found)
    lexicon: dict[str, int] = {}
    for label, count in enumerate(counts):
        for word, n in count.most_common(LEXICON_WORDS):
            if n > 2 and n > 2 * max((c[word] for c in counts if c is not count), default=0):
                lexicon[word] = label
    size = len(languages)
    model = Model(languages, lexicon, np.zeros((BUCKETS + size, size)), np.zeros((size, size)))
    stream, truth, starts = _mixed_texts(words, labels, np.random.default_rng(0))
    if size < 2 or not stream:
        return model

    distinct, which = np.unique(np.array(stream, dtype=object), return_inverse=True)
    owner, feature = model.features(distinct.tolist())
    target = np.eye(size)[truth]
    inner = ~starts[1:]
    rates = [np.full_like(x, 1e-8) for x in (model.weights, model.transitions)]
    for _ in range(ROUNDS):
        scores = summed(owner, model.weights[feature], len(distinct))[which]
        forward, backward = forward_backward(scores, starts, model.transitions)
        both = forward * backward
        wrong = summed(which, target - both / both.sum(axis=1, keepdims=True), len(distinct))
        ahead = backward[1:] * np.exp(scores[1:] - scores[1:].max(axis=1, keepdims=True))
        pairs = forward[:-1, :, None] * np.exp(model.transitions) * ahead[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        seen = np.einsum("ta,tb->ab", target[:-1][inner], target[1:][inner])
        steps = (summed(feature, wrong[owner], len(model.weights)), seen - pairs[inner].sum(axis=0))
        for value, step, rate in zip((model.weights, model.transitions), steps, rates, strict=True):
            rate += step**2
            value += 0.3 * step / np.sqrt(rate)
    model.weights = model.weights.astype("float32")
    return model


class Labeller:
    """Names the languages of texts, remembering the scores of words it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))
        self.lettered = np.zeros(0, dtype=bool)

    def _look_up(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(set(words))
            self.scores, self.lettered = self.scores[:0], self.lettered[:0]
        if new:
            letters = [_letters(w) for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.model.scores(letters)])
            self.lettered = np.concatenate([self.lettered, np.fromiter(map(bool, letters), "bool", len(letters))])
        return np.fromiter(map(self.known.__getitem__, words), "int64", len(words))

    def label(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        """The main language of each text, and its share of the text's words."""
        sizes = np.array([len(t) for t in texts])
        share = np.zeros((len(texts), len(self.model.languages)))
        if sizes.sum() and self.model.languages:
            which = self._look_up([w for t in texts for w in t])
            text = np.repeat(np.arange(len(texts)), sizes)
            starts = np.diff(text, prepend=-1) > 0
            chances = posteriors(self.scores[which], starts, self.model.transitions)
            share = summed(text, chances * self.lettered[which, None], len(texts))
        total = share.sum(axis=1)
        best = share.argmax(axis=1) if share.shape[1] else total
        return [
            (self.model.languages[b], min(1.0, float(s[b] / n))) if n > 0 else (UNKNOWN, 0.0)
            for b, s, n in zip(best, share, total, strict=True)
        ]


def learn_languages(docs: DataFrame, usable: Column) -> Model:
    """Fit the classifier to a bounded sample of documents with a known language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Rows for which ``usable`` holds and
    neither text nor lang is null may be drawn, ``SAMPLE_DOCUMENTS`` or so per language.
    """
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    limit = F.lit(0.0)
    for lang, n in counts.items():
        limit = F.when(F.col("lang") == lang, SAMPLE_DOCUMENTS / n).otherwise(limit)
    sample = labelled.where(chance < limit).select("doc_id", "text", "lang").orderBy("doc_id", "text", "lang").collect()
    return train([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their whole texts alone.

    ``score`` is the share of the text's words in that language, from 0 to 1. A null
    text, or one without a letter, is ``und`` with score 0. Columns of those names are
    replaced; all others stay.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        for batch in batches:
            out, waiting, held = [], [], 0
            for text in batch:
                waiting.append(text.lower().split() if text else [])
                held += len(waiting[-1])
                if held >= WORDS_AT_ONCE:
                    out += labeller.label(waiting)
                    waiting, held = [], 0
            out += labeller.label(waiting) if waiting else []
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*rest, predict("text").alias("predicted")).select(*rest, "predicted.*")


def in_held_out_third() -> Column:
    """Whether a document is kept from learning, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs, ~in_held_out_third())
    return identify_languages(docs.select("doc_id", "text", in_held_out_third().alias("held_out")), model).drop("text")
