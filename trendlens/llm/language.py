"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one filter, sized for all n-grams seen in learning.  Each of
its slots is a mask with one bit per language, in as many words as needed, so a
lookup that combines an n-gram's slots returns every language that has the
n-gram.  A text's lookups are counted per language, corrected for
the false positives that a filter so full gives, and the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.repeats import plain_array, text_buffer
from trendlens.llm.sampling import labelled_sample
from trendlens.llm.staging import settled
from trendlens.llm.wordhash import eight_bytes

SIZES = (3, 5)  # bytes in an n-gram
ROOM = 8  # slots for each n-gram in the filter
SAMPLE_ROWS = 8_000  # labelled texts to learn from, at most
SHARE = 0.25  # a language has an n-gram if it is this common there, compared with where it is most common
DOUBT = 20  # texts without the n-gram that are added to each language, so that a few texts prove little

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Lower-case letters stay; other ASCII characters count as a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[97:123] = np.arange(97, 123)


def grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' n-grams as integers, whether each lies inside one text, and the texts' offsets."""
    buffer, offsets = text_buffer(texts)
    found = eight_bytes(_FOLDED[buffer])[: len(buffer) - 64] & np.uint64((1 << 8 * size) - 1)
    inside = np.ones(len(found) + size, dtype=bool)
    for back in range(1, size):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    return found, inside[: len(found)], offsets


def _slots(found: np.ndarray, size: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram in a filter of ``slots`` slots, a power of two."""
    shift = np.uint64(65 - int(slots).bit_length())
    found = found + np.uint64(size << 56)
    return (found * _FIRST) >> shift, (found * _SECOND) >> shift


@dataclass
class LanguageFilter:
    """``masks`` has a bit per language in each slot, 64 languages a row; ``chance`` is each one's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], number: np.ndarray, size: np.ndarray, gram: np.ndarray) -> LanguageFilter:
        """The arrays have the language's number, the size and the integer of each n-gram."""
        slots = 1 << max(16, int(ROOM * len(gram)).bit_length())
        masks = np.zeros((len(languages) // 64 + 1, slots), dtype=np.uint64)
        chance = np.zeros(len(languages))
        for own in range(len(languages)):
            row, bit = masks[own // 64], np.uint64(own % 64)
            for length in SIZES:
                for places in _slots(gram[(number == own) & (size == length)], length, slots):
                    row[places] |= np.uint64(1) << bit
            chance[own] = ((row >> bit) & np.uint64(1)).mean() ** 2
        return cls(languages, masks, chance)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has."""
        total, hits = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for size in SIZES:
            found, inside, offsets = grams(texts, size)
            first, second = _slots(found, size, self.masks.shape[1])
            having = self.masks[:, first] & self.masks[:, second]
            having[:, ~inside] = 0
            sums = np.concatenate([[0], np.cumsum(inside)])
            total += np.diff(sums[offsets])
            for number in range(len(self.languages)):
                sums = np.concatenate([[0], np.cumsum((having[number // 64] >> np.uint64(number % 64)) & np.uint64(1), dtype=np.int64)])
                hits[:, number] += np.diff(sums[offsets])
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def language_filter(sample: DataFrame) -> LanguageFilter:
    """Fit the filter on ``text`` and ``label`` (the language) of a bounded sample."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), dtype=object)
            for label in sorted(set(labels)):
                texts = plain_array(pa.chunked_array([batch.column(0).filter(pa.array(labels == label))]))
                for size in SIZES:
                    found, inside, offsets = grams(texts, size)
                    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[inside]
                    # Each text counts once for an n-gram.
                    order = np.lexsort((text, found[inside]))
                    gram, text = found[inside][order], text[order]
                    new = np.ones(len(gram), dtype=bool)
                    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
                    value, count = np.unique(gram[new], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(value), pa.string()), pa.array([size] * len(value), pa.int32()),
                         pa.array(value.astype(np.int64)), pa.array(count)],
                        names=["label", "size", "gram", "texts"],
                    )

    sample = settled(sample.select("text", F.col("label").cast("string")))
    totals = sample.groupBy("label").agg(F.count(F.lit(1)).alias("total"))  # a row per language of the sample
    counted = sample.mapInArrow(collect, "label string, size int, gram long, texts long")
    counted = counted.groupBy("label", "size", "gram").agg(F.sum("texts").alias("texts")).join(F.broadcast(totals), "label")
    common = F.col("texts") / (F.col("total") + DOUBT)
    most = F.max(common).over(Window.partitionBy("size", "gram"))
    # Texts that quote another language would otherwise give theirs all of its n-grams.
    kept = counted.withColumn("most", most).where(common >= SHARE * F.col("most")).select("label", "size", "gram")
    rows = kept.toArrow()  # the n-grams of a bounded sample
    languages = sorted(set(rows.column("label").unique().to_pylist()))
    number = pc.index_in(rows.column("label"), pa.array(languages, pa.string()))
    return LanguageFilter.build(
        languages, number.to_numpy(), rows.column("size").to_numpy(), rows.column("gram").to_numpy().astype(np.uint64)
    )


def languages(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (0 to 1) of every document.

    ``labels`` has the columns ``id`` and ``label`` (a language); at most
    ``sample_rows`` of them are learned from.  A prediction depends on the
    text alone.  Texts that are null or have no letter, and all texts if
    nothing was learned, are ``und`` with score 0.  Of languages with equal
    counts the first by name wins.  Repeated rows get equal results.  Other
    columns are dropped, so their names don't matter.
    """
    fitted = language_filter(labelled_sample(docs, labels, sample_rows, id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                share = model.counts(plain_array(pa.chunked_array([batch.column(1)])))
                best = share.argmax(axis=1) if len(model.languages) else np.zeros(batch.num_rows, dtype=int)
                score = share.max(axis=1, initial=0.0)
                known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & (len(model.languages) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, score, 0.0))],
                    names=["id", "lang_pred", "score"],
                )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    return texts.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
