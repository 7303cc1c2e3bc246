"""Toxicity scores by logistic regression, trained with FTRL-proximal.

The features are hashed words, word pairs and pairs with one word between
them (skip-grams).  FTRL-proximal gives every weight its own learning rate
and, through its L1 term, leaves weights at zero unless several examples
support them.  So the model is a few thousand numbers, small enough to
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.repeats import plain_array, text_buffer
from trendlens.llm.sampling import labelled_sample
from trendlens.llm.wordhash import joined_names, separator_table, word_bounds, word_names

FEATURE_BITS = 20
SAMPLE_ROWS = 8_000  # labelled texts to learn from, at most; one task reads them
EPOCHS = 8
TEXTS_AT_ONCE = 250  # texts whose features a task holds in full

RATE, SMOOTHING = 3.0, 1.0  # alpha and beta of the per-coordinate rates
L1, L2 = 4.0, 0.0

THRESHOLD = 0.7

# Everything in ASCII that is not a letter separates words here.
_SEPARATORS = separator_table(bytes(x for x in range(128) if not chr(x).isalpha()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SKIP = np.uint64(0x94D049BB133111EB)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text that each belongs to; repeats included."""
    buffer, offsets = text_buffer(texts)
    buffer = _LOWER[buffer]
    gaps = _SEPARATORS.copy()
    starts, ends = word_bounds(buffer[:-64], gaps)
    # A word that runs into the next text is cut at the border.
    text = np.searchsorted(offsets, starts, "right") - 1
    borders = np.unique(offsets[1:-1])
    at = np.searchsorted(starts, borders, "right") - 1
    crossing = (at >= 0) & (borders > starts[at]) & (borders < ends[at]) if len(starts) else np.zeros(0, bool)
    if len(starts) and crossing.any():
        cuts = borders[crossing]
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        text = np.searchsorted(offsets, starts, "right") - 1
    names = word_names(buffer, starts, ends)
    pairs = joined_names(names[:-1], names[1:])
    skips = joined_names(names[:-2] ^ _SKIP, names[2:])
    features = np.concatenate([names, pairs[text[:-1] == text[1:]], skips[text[:-2] == text[2:]]])
    owner = np.concatenate([text, text[:-1][text[:-1] == text[1:]], text[:-2][text[:-2] == text[2:]]])
    return (joined_names(features, features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner


def ftrl_weights(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the features and, last, of the bias, learned one example at a time."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        push = np.maximum(np.abs(z[at]) - L1, 0.0) * -np.sign(z[at])
        return push / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)).tolist():
            at = examples[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            seen = n[at]
            z[at] += slope - (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / RATE * w
            n[at] = seen + slope * slope
    return weights(slice(None))


def learned_weights(sample: DataFrame) -> np.ndarray:
    """Weights from a bounded sample with ``text`` and ``label`` (0 or 1)."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                features, owner = text_features(plain_array(pa.chunked_array([batch.column(0)])))
                both = np.unique(owner * (1 << FEATURE_BITS) + features)
                cuts = np.searchsorted(both, np.arange(1, batch.num_rows) << FEATURE_BITS)
                for part in np.split(both & ((1 << FEATURE_BITS) - 1), cuts):
                    examples.append(np.append(part, 1 << FEATURE_BITS).astype(np.int32))
                labels.append(batch.column(1).to_numpy())
        if examples:
            weights = ftrl_weights(examples, np.concatenate(labels))
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["feature", "weight"])

    # In a fixed order, so that every run learns the same.
    ordered = sample.select("text", F.col("label").cast("int")).repartition(1).sortWithinPartitions("text", "label")
    found = ordered.mapInArrow(learn, "feature long, weight double").collect()  # at most 2 ** FEATURE_BITS + 1 rows
    weights = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
    for feature, weight in found:
        weights[feature] = weight
    return weights


def toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Callable[[Column], Column]:
    """Learn from labelled documents and return the function that scores a text column.

    ``labels`` has the columns ``id`` and ``label`` (1 for toxic); at most
    ``sample_rows`` of them are learned from.  A score (0 to 1, higher is more
    likely toxic) depends on the text alone.  Null and empty texts get the
    score of a text without features.  Without any labels every score is 0.5.
    """
    weights = docs.sparkSession.sparkContext.broadcast(
        learned_weights(labelled_sample(docs, labels, sample_rows, id_col, text_col))
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = weights.value
        scores = [np.empty(0)]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = plain_array(pa.chunked_array([texts.slice(start, TEXTS_AT_ONCE)]))
            features, owner = text_features(part)
            used = model[features] != 0
            both = np.unique(owner[used] * (1 << FEATURE_BITS) + features[used])
            known = model[both & ((1 << FEATURE_BITS) - 1)]
            margin = np.bincount(both >> FEATURE_BITS, known, minlength=len(part)) + model[-1]
            scores.append(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
        return pa.array(np.concatenate(scores))

    return score


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Id and ``score`` of every document, as ``toxicity_scorer`` gives it.

    Repeated rows get equal scores.  Other columns are dropped, so their names
    don't matter.
    """
    score = toxicity_scorer(docs, labels, id_col, text_col, **settings)
    return docs.select(id_col, score(F.col(text_col)).alias("score"))
