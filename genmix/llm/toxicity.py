"""Toxicity scoring with subword-bag embeddings.

A word is the mean of the vectors of its character n-grams and of the word
itself; a text is the mean of its words; a linear softmax turns that mean into
a probability. Vectors and softmax are trained jointly, in numpy, on a bounded
sample of labelled texts. Misspelt and unseen words share n-grams with known
ones, so they are scored by what they resemble.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import bounded_batches, frees_memory, schema_with, text_bytes, text_chunks, with_column
from genmix.llm.hashing import prefix_sums, span_hashes
from genmix.llm.words import lower_bytes, word_spans

BUCKETS = 1 << 17    # rows of the n-gram vector table
DIMENSIONS = 4
NGRAMS = (3, 4, 5)   # lengths of the n-grams, in bytes, with a blank at both word ends
# Training takes at most about this many texts of each label, chosen by a hash
# of their id, and none longer than SAMPLE_TEXT_BYTES. Scoring has no such bound.
SAMPLE_TOXIC, SAMPLE_CLEAN = 3000, 6000
SAMPLE_TEXT_BYTES = 20_000
STEPS = 50
RATE = 0.05
DAMPING = 0.02
SCALE = 30.0         # of a text's mean vector, so that a few words can decide
EMPTY_WORDS = 10.0   # words without a score that are added to each text's mean
TABLE_WORDS = 500_000  # word scores a worker keeps before it starts anew
ASIDE = 5              # one in so many sample texts of each label calibrates the scores


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word by word, and how many each word has.

    A word's buckets are those of its n-grams and of itself. ``data`` needs a
    blank before and after each word.
    """
    sums = prefix_sums(data)
    spans = ends - starts
    counts = 1 + sum(np.maximum(0, spans + 3 - n) for n in NGRAMS)
    first = np.cumsum(counts) - counts
    buckets = np.zeros(int(counts.sum()), np.int32)
    buckets[first] = span_hashes(sums, starts, ends) % np.uint64(BUCKETS)
    first = first + 1
    for n in NGRAMS:
        count = np.maximum(0, spans + 3 - n)
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(starts - 1, count) + step
        buckets[np.repeat(first, count) + step] = span_hashes(sums, at, at + n) % np.uint64(BUCKETS)
        first = first + count
    return buckets, counts


@dataclass
class WordCounts:
    """Distinct words of some texts and their square-root counts in each text."""

    data: np.ndarray      # lower-case bytes, blanks between texts
    starts: np.ndarray    # of one occurrence of each distinct word
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray      # text, word and weight of every distinct pair
    word: np.ndarray
    weight: np.ndarray


def word_counts(column: pa.Array) -> WordCounts:
    data, offsets = text_bytes(column)
    data = np.insert(lower_bytes(data), offsets, 32)
    starts, ends = word_spans(data)
    text = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    hashes, first, word = np.unique(span_hashes(prefix_sums(data), starts, ends),
                                    return_index=True, return_inverse=True)
    pairs, counts = np.unique(text * max(1, len(hashes)) + word, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(hashes)))
    weight = np.sqrt(counts)
    weight /= (np.bincount(text, weight, minlength=len(column)) + EMPTY_WORDS)[text]
    return WordCounts(data, starts[first], ends[first], hashes, text, word, weight)


@dataclass
class Model:
    """``bucket_scores``: the softmax's toxic-minus-clean score of each n-gram vector."""

    bucket_scores: np.ndarray
    bias: float
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    known_scores: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.logits(column), -500, 500)))

    def logits(self, column: pa.Array) -> np.ndarray:
        words = word_counts(column)
        if len(self.known) > TABLE_WORDS:
            self.known, self.known_scores = np.zeros(0, np.uint64), np.zeros(0)
        new = ~np.isin(words.hashes, self.known, assume_unique=True)
        if new.any():
            buckets, counts = subwords(words.data, words.starts[new], words.ends[new])
            sums = np.add.reduceat(self.bucket_scores[buckets], np.cumsum(counts) - counts)
            at = np.searchsorted(self.known, words.hashes[new])
            self.known = np.insert(self.known, at, words.hashes[new])
            self.known_scores = np.insert(self.known_scores, at, sums / counts)
        each = self.known_scores[np.searchsorted(self.known, words.hashes)]
        mean = np.bincount(words.text, each[words.word] * words.weight, minlength=len(column))
        return SCALE * mean + self.bias


def sample_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Buckets and their number for every distinct word; text, word and weight of every pair."""
    known, number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    parts = []
    for first, end in text_chunks(texts):
        words = word_counts(texts.slice(first, end - first))
        new = ~np.isin(words.hashes, known, assume_unique=True)
        at = np.searchsorted(known, words.hashes[new])
        number = np.insert(number, at, len(known) + np.arange(len(at)))
        known = np.insert(known, at, words.hashes[new])
        parts.append((*subwords(words.data, words.starts[new], words.ends[new]),
                      (words.text + first).astype(np.int32),
                      number[np.searchsorted(known, words.hashes)][words.word],
                      (SCALE * words.weight).astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def calibration(logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into those of the observed shares of toxic texts.

    Platt's method: a logistic regression by Newton's steps. Its targets lie slightly
    inside 0 and 1, so that the slope stays finite where the logits part the labels.
    """
    n_toxic = toxic.sum()
    target = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(toxic) - n_toxic + 2))
    x = np.stack([logits, np.ones_like(logits)])

    def loss(fit: np.ndarray) -> float:
        z = fit @ x
        return float((weights * (np.logaddexp(0, z) - target * z)).sum())

    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -500, 500)))
        curvature = (x * weights * p * (1 - p)) @ x.T + 1e-9 * weights.sum() * np.eye(2)
        step = np.linalg.solve(curvature, x @ (weights * (p - target)))
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit - step
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def cross_calibration(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """``calibration`` on texts set aside from a model that is trained on the others.

    Slope 1 and offset 0 without such texts of both labels, or where that model does not tell them apart.
    """
    place = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic != 1))
    aside = place % ASIDE == 0
    if not 0 < toxic[aside].sum() < aside.sum():
        return 1.0, 0.0
    model = train_vectors(texts.filter(pa.array(~aside)), toxic[~aside], weights[~aside])
    kept = texts.filter(pa.array(aside))
    logits = np.concatenate([model.logits(kept.slice(first, end - first)) for first, end in text_chunks(kept)])
    slope, offset = calibration(logits, toxic[aside], weights[aside])
    return (slope, offset) if slope > 0 else (1.0, 0.0)


def train(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray) -> Model:
    """Fit a model to the whole sample, with calibrated scores.

    Training ranks texts well but leaves their scores too close to the overall share.
    ``weights`` restore each label's share among all labelled texts.
    """
    slope, offset = cross_calibration(texts, toxic, weights)
    model = train_vectors(texts, toxic, weights)
    return Model(slope * model.bucket_scores, slope * model.bias + offset)


def train_vectors(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray) -> Model:
    """Fit vectors and softmax together by Adam over all given texts.

    Without a text of both labels every score is the share of toxic ones.
    """
    share = float(np.clip((weights * toxic).sum() / max(weights.sum(), 1e-9), 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(BUCKETS), bias)
    buckets, counts, text, word, pair_weight = sample_features(texts)
    if not len(counts):
        return Model(np.zeros(BUCKETS), bias)
    first = np.cumsum(counts) - counts
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32)
    softmax = random.normal(0, 1, DIMENSIONS).astype(np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax)]
    for step in range(1, STEPS + 1):
        mean = np.stack([
            np.bincount(text, (np.add.reduceat(v[buckets], first) / counts)[word]
                        * pair_weight, minlength=len(toxic)) for v in vectors])
        error = weights * (1 / (1 + np.exp(-(softmax @ mean + bias))) - toxic) / weights.sum()
        per_word = np.bincount(word, error[text] * pair_weight,
                               minlength=len(counts)) / counts
        per_bucket = np.bincount(buckets, np.repeat(per_word.astype(np.float32), counts),
                                 minlength=BUCKETS)
        gradients = (softmax[:, None] * per_bucket, mean @ error)
        for value, gradient, (m, v) in zip((vectors, softmax), gradients, moments, strict=True):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            # Rare n-grams have small gradients; damping keeps them from being learnt by heart.
            damping = DAMPING * np.abs(gradient).max() + 1e-12
            value -= (RATE * (m / (1 - 0.9 ** step))
                      / (np.sqrt(v / (1 - 0.99 ** step)) + damping)).astype(np.float32)
        bias -= 5 * RATE * float(error.sum())
    return Model((softmax @ vectors).astype(float), bias)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> Model:
    """Train on a bounded sample of the labelled documents.

    Rows of ``labels`` with a null or other label than 0 and 1 are left out.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
                          ).where("id IS NOT NULL AND y IN (0, 1)")
    totals = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = {y: min(1.0, most / max(totals.get(y, 0), 1))
             for y, most in ((0, SAMPLE_CLEAN), (1, SAMPLE_TOXIC))}
    chosen = known.where(place < F.when(F.col("y") == 1, share[1]).otherwise(share[0]))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .where(F.octet_length("text") <= SAMPLE_TEXT_BYTES))
    # The sample's ids are bounded, so they go to every task and no text is shuffled.
    sample = texts.join(F.broadcast(chosen), "id").select("text", "y").toArrow()
    toxic = sample.column("y").to_numpy().astype(float)
    weights = np.where(toxic == 1, 1 / share[1], 1 / share[0])
    return train(sample.column("text").combine_chunks(), toxic, weights)


def score(df: DataFrame, model: Model, text_column: str = "text",
          score_column: str = "score") -> DataFrame:
    """Add the probability (double) that each text is toxic.

    Whole texts are scored. A null or empty text gets the score of a text
    without known words. All columns are kept; a column named like
    ``score_column`` is an error.
    """
    at = df.columns.index(text_column)
    bucket_scores, bias = model.bucket_scores, model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(bucket_scores, bias)
        for batch in batches:
            for first, end in text_chunks(batch.column(at)):
                part = batch.slice(first, end - first)
                yield with_column(part, score_column, pa.array(own.scores(part.column(at))))

    return bounded_batches(df).mapInArrow(frees_memory(run), schema_with(df, score_column, "double"))
