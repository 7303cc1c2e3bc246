"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles.  A MinHash signature has
many coordinates, each the smallest value that one random order gives to the
set.  Here two permutations of the 32-bit numbers make all of them: the first
scatters the shingles, and coordinate k is the smallest value of the second
one, shifted circularly by k.

Signatures are cut into bands.  Documents with one equal band share a bucket,
and the full sets of documents in a bucket are compared.  At a similarity of
0.85 two documents miss each other in all bands once in a million times.

Comparing all pairs of a large bucket isn't needed to know which documents
are connected.  First every document is compared in its largest bucket only.
Buckets whose documents are all connected by then are done, and the others
are compared completely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import named_words, pieces
from trendlens.llm.components import component_labels
from trendlens.llm.staging import settled
from trendlens.llm.wordhash import joined_names

SHINGLE = 5  # words
SIMILARITY = 85  # percent of the union that two linked sets share
BANDS = 30
BAND_ROWS = 6  # signature coordinates in a band

COMPARED = 1 << 19  # shingles that one task compares on average
HEAVY_SHARE = 1000  # a text with more than this fraction of all rows is joined by broadcast

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _permuted(values: np.ndarray, key: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, chosen by ``key``."""
    values = values ^ np.uint32(key)
    for factor, shift in ((0x7FEB352D, 15), (0x846CA68B, 16)):
        values ^= values >> np.uint32(shift)
        values *= np.uint32(factor)
    values ^= values >> np.uint32(16)
    return values


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The names of each text's distinct shingles, in ascending order.

    Letters A to Z count as lower case.  A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    names, first_word = named_words(texts, _LOWER)
    bounds = first_word.tolist()
    wide = [names]  # names of 1, 2, ... consecutive words
    for more in range(1, shingle):
        wide.append(joined_names(wide[-1][:-1], names[more:]) if len(names) > more else names[:0])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        width = min(b - a, shingle)
        sets.append(np.unique(wide[width - 1][a : b - width + 1]) if width else names[:0])
    return sets


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of bucket names for each of the sets, none of which is empty."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    scattered = _permuted((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), 0x2545F491)
    keys = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, dtype=np.uint64)
        for shift in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(_permuted(scattered + np.uint32(shift), 0x9E3779B9), starts)
            key = joined_names(key, least.astype(np.uint64))
        keys[:, band] = key
    return keys.view(np.int64)


def _content(names: np.ndarray) -> bytes:
    return hashlib.blake2b(names.tobytes(), digest_size=16).digest()


def _signed(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Set size, digest of the set and bucket names of every document."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, 1):
            sets = shingle_sets(texts, shingle)
            full = [x for x in sets if len(x)]
            keys = iter(band_keys(full, bands, rows) if full else ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([_content(x) for x in sets], pa.binary()),
                pa.array([next(keys) if len(x) else None for x in sets], pa.list_(pa.int64())),
            ], schema=schema)

    return docs.mapInArrow(sign, "id long, n_shingles long, content binary, bands array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The shingles of the texts that ``wanted`` names by id and content."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, 2):
            sets = shingle_sets(texts, shingle)
            found = [(x, y.tobytes()) for x, y in zip(batch.column(1).to_pylist(), sets, strict=True) if _content(y) == x]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.binary()) for i in range(2)], names=["content", "shingles"]
            )

    texts = wanted.withColumnRenamed("node", "id").join(docs, "id").select("id", "content", "text")
    return texts.mapInArrow(read, "content binary, shingles binary").dropDuplicates(["content"])


def linked_pairs(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect every pair of similar sets, at most one for each set.

    Starts at a set not reached yet and follows its similar sets, so n nearly
    equal sets give n - 1 links.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(known), dtype=np.int32)
    open_ = np.arange(len(sets))
    queue: list[int] = []
    while len(open_):
        if not queue:
            queue, open_ = [int(open_[0])], open_[1:]
            continue
        at = queue.pop()
        own = codes[starts[at] : starts[at] + sizes[at]]
        present[own] = 1
        shared = np.add.reduceat(present[codes], starts)[open_]
        present[own] = 0
        near = 100 * shared.astype(np.int64) >= similarity * (sizes[at] + sizes[open_] - shared)
        if near.any():
            yield at, open_[near]
            queue.extend(open_[near].tolist())
            open_ = open_[~near]


def _compared(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between the members of each group, given as (bucket, part, other_part, content, node)."""

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        found = []
        if len(nodes) > 1:
            names = [np.frombuffer(x, dtype=np.uint64) for x in group.column("shingles").to_pylist()]
            found = list(linked_pairs(names, similarity))
        empty = np.empty(0, dtype=np.int64)
        return pa.table({
            "node": pa.array(np.concatenate([empty, *(np.full(len(x), nodes[at]) for at, x in found)])),
            "other": pa.array(np.concatenate([empty, *(nodes[x] for _, x in found)])),
        })

    return settled(
        members.join(sets, "content").groupBy("bucket", "part", "other_part").applyInArrow(compare, "node long, other long")
    )


def _links(texts: DataFrame, docs: DataFrame, shingle: int, similarity: int, compared: int) -> DataFrame:
    """Links that connect all similar texts, given as (content, node, n_shingles, bands)."""
    entries = settled(texts.select("content", "node", "n_shingles", F.explode("bands").alias("bucket")))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("weight"),
        F.bit_xor(F.xxhash64("content")).alias("one"), F.bit_xor(F.xxhash64("content", F.lit(1))).alias("two"),
    ).where("members > 1")
    # Two similar texts share many buckets; of buckets with the same members one is enough.
    buckets = buckets.groupBy("members", "one", "two").agg(F.min("bucket").alias("bucket"), F.first("weight").alias("weight"))
    parts = F.ceil(F.col("weight") / compared).alias("parts")
    shared = settled(entries.join(buckets.select("bucket", "members", parts), "bucket"))
    sets = settled(_sets_of(docs, shared.select("content", "node").distinct(), shingle))

    # Every text in its largest bucket.  A bucket too large for one task is cut into parts, and its best-connected text joins all.
    home = shared.groupBy("content", "node").agg(
        F.max(F.struct("members", "bucket", "parts")).alias("home"), F.sum("members").alias("degree")
    ).select("content", "node", "degree", "home.bucket", "home.parts")
    part = F.pmod(F.xxhash64("content"), F.col("parts"))
    hubs = home.where("parts > 1").groupBy("bucket", "parts").agg(F.max(F.struct("degree", "content", "node")).alias("hub"))
    hubs = hubs.select("bucket", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "hub.content", "hub.node")
    first = home.select("bucket", part.alias("part"), "content", "node").unionByName(hubs).distinct()
    links = _compared(first.withColumn("other_part", F.col("part")), sets, similarity)

    # Buckets that still hold texts of several components: all pairs of parts.
    labels = component_labels(links)
    labelled = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = shared.join(open_.select("bucket"), "bucket").select(
        "bucket", "content", "node", part.alias("own"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("with")
    )
    rest = rest.select("bucket", "content", "node", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other_part"))
    return links.unionByName(_compared(rest, sets, similarity))


def _links_by_id(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the different texts of rows that share an id."""
    seen = F.xxhash64("content")
    several = rows.groupBy("id").agg(F.min(seen).alias("low"), F.max(seen).alias("high")).where("low < high").select("id")
    return rows.join(several, "id").join(texts, "content").select(F.col("id").alias("node"), F.col("node").alias("other"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    similarity: int = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    compared: int = COMPARED,
) -> DataFrame:
    """Group documents whose shingle sets share at least ``similarity`` percent of their union.

    Returns the id, ``n_shingles`` (size of the set), ``component_id``, the
    smallest id that links lead to, and ``kept``, whether that is the
    document's own id.

    Null texts and texts without words have an empty set and are linked with
    nothing, as are rows without an id.  Rows that share an id are one
    document with the links of all of them.  An empty table gives an empty
    result.  Other columns are dropped, so their names don't matter.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settled(_signed(docs, shingle, bands, band_rows))
    linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    texts = settled(signed.where(linkable).groupBy("content").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.count("*").alias("copies")
    ))
    links = _links(texts, docs, shingle, similarity, compared)
    labels = component_labels(links.unionByName(_links_by_id(signed.where(linkable), texts)))
    groups = settled(texts.join(labels, "node", "left").select(
        "content", "copies", F.coalesce("component", "node").alias("component_id")
    ))
    # All copies of a text would meet in one task; the few texts with very many copies are looked up in every task.
    rows = signed.select("id", "n_shingles", "content")
    often = F.col("copies") > signed.count() / HEAVY_SHARE
    heavy = F.broadcast(groups.where(often).drop("copies"))
    single = rows.where(~linkable).select("id", "n_shingles", F.col("id").alias("component_id"))
    many = rows.where(linkable).join(heavy, "content").drop("content")
    few = rows.where(linkable).join(heavy.select("content"), "content", "left_anti")
    few = few.join(groups.where(~often).drop("copies"), "content").drop("content")
    found = single.unionByName(many).unionByName(few)
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
