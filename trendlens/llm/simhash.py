"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Each is the majority, over the text's word
shingles, of one bit of the shingles' hashes, so similar texts get
fingerprints that differ in few bits.

Fingerprints within a given distance are found by an inverted index over
byte positions.  With at most ``distance`` differing bits, at least 8 -
``distance`` of the 8 bytes are equal.  The postings are keyed by that many
positions and their bytes, so two fingerprints meet only where their tally of
shared positional bytes reaches the guaranteed minimum; their bits are then
compared.  Documents linked by chains of such pairs form a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import component_labels
from trendlens.llm.staging import settled

SHINGLE = 4  # words
DISTANCE = 4  # differing bits
SEED = 42

# Fingerprints compared pair by pair in one posting list; longer lists are linked through shared neighbours.
COMPARED = 4096

_ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one text; 0 if it has no words."""
    words = (text or "").encode().translate(_ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(line)]
    digest, seed = xxhash.xxh64_digest, SEED
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts, stops, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """Id and ``fingerprint`` (its 64 bits as a signed long) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(scan, "id long, fingerprint long")


def _postings(prints: DataFrame, distance: int) -> DataFrame:
    """One row per fingerprint and choice of 8 - ``distance`` byte positions."""
    masks = [sum(0xFF << (8 * x) for x in chosen) for chosen in combinations(range(8), 8 - distance)]
    signed = [x - (1 << 64) if x >> 63 else x for x in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(x)).alias("bytes"))
                     for i, x in enumerate(signed)])
    return prints.select("fingerprint", F.explode(keys).alias("key")).select("key.choice", "key.bytes", "fingerprint")


def _links_in_list(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every pair within ``distance``, at most one per fingerprint.

    Starts at each fingerprint not reached yet and follows neighbours, so a
    list of n near-equal fingerprints gives n - 1 links, not n * n / 2.
    """
    open_ = np.arange(len(prints))
    ones, others = [], []
    while len(open_) > 1:
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            near = np.bitwise_count((prints[open_] ^ prints[at]).view(np.uint64)) <= distance
            found = open_[near]
            if len(found):
                ones.append(np.full(len(found), prints[at]))
                others.append(prints[found])
                queue.extend(found.tolist())
                open_ = open_[~near]
    empty = np.empty(0, dtype=prints.dtype)
    return np.concatenate([empty, *ones]), np.concatenate([empty, *others])


def _listed_links(postings: DataFrame, distance: int, compared: int) -> tuple[DataFrame, DataFrame]:
    """Links inside the posting lists, and the members of lists longer than ``compared``."""

    def record(choice, key, one, other) -> pa.RecordBatch:
        columns = [pa.array(choice, pa.int8()), *(pa.array(x, pa.int64()) for x in (key, one, other))]
        return pa.RecordBatch.from_arrays(columns, names=["choice", "bytes", "fingerprint", "other"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int8), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in chain(batches, [None]):
            columns = held
            if batch is not None:
                columns = [np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(held)]
            choice, key, prints = columns
            if not len(key):
                continue
            new = np.flatnonzero((choice[1:] != choice[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.append(0, new), np.append(new, len(key))
            size = ends - starts
            ones, others = [], []
            complete = size > 1
            complete[-1] &= batch is None or size[-1] > compared
            for a, b in zip(starts[complete], ends[complete], strict=True):
                if b - a > compared:
                    yield record(choice[a:b], key[a:b], prints[a:b], prints[a:b])
                else:
                    one, other = _links_in_list(prints[a:b], distance)
                    ones.append(one)
                    others.append(other)
            if ones:
                one, other = np.concatenate(ones), np.concatenate(others)
                yield record([None] * len(one), [None] * len(one), one, other)
            # The last list may go on.  Of a long one enough is held to know it again; members may come twice.
            held = [x[starts[-1] :][: compared + 1] for x in columns]

    placed = postings.repartition("choice", "bytes").sortWithinPartitions("choice", "bytes")
    found = settled(placed.mapInArrow(walk, "choice byte, bytes long, fingerprint long, other long"))
    links = found.where("choice is null").select(F.col("fingerprint").alias("node"), "other")
    return links, found.where("choice is not null").drop("other")


def _links_by_neighbours(members: DataFrame, distance: int) -> DataFrame:
    """Links inside long lists, without comparing pairs.

    Each fingerprint names every value within half the distance in the bits
    that its list leaves open.  Two fingerprints are within the distance
    exactly if they name a common value, so all that name one are linked to
    the smallest of them.
    """
    choices = list(combinations(range(8), 8 - distance))

    def flips(choice: int) -> np.ndarray:
        free = [8 * x + i for x in range(8) if x not in choices[choice] for i in range(8)]
        sets = [c for n in range(distance // 2 + 1) for c in combinations(free, n)]
        return np.array([sum(1 << x for x in c) for c in sets], dtype=np.uint64).view(np.int64)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            choice, prints = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for at in range(0, len(prints), 256):
                for one in np.unique(choice[at : at + 256]).tolist():
                    known.setdefault(one, flips(one))
                    own = prints[at : at + 256][choice[at : at + 256] == one]
                    values = (own[:, None] ^ known[one]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values), pa.array(np.repeat(own, len(known[one])))], names=["value", "fingerprint"]
                    )

    named = members.mapInArrow(name, "value long, fingerprint long")
    least = named.groupBy("value").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    shared = least.where("least <> most").select("value", "least")
    return named.join(shared, "value").select(F.col("fingerprint").alias("node"), F.col("least").alias("other")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
    compared: int = COMPARED,
) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` or fewer differing bits.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the document's component.
    ``distance`` is an even number below 8.

    Texts without words, null texts among them, have fingerprint zero and are
    linked like any others.  Shorter texts than a shingle are one shingle.  A
    null id never names a component that has other ids.  Repeated rows give
    repeated results.  Other columns are dropped, so their names don't matter.
    """
    if distance not in (0, 2, 4, 6):
        raise ValueError("distance must be 0, 2, 4 or 6")
    prints = settled(fingerprints(docs, id_col, text_col, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links, members = _listed_links(_postings(distinct, distance), distance, compared)
    if not members.isEmpty():
        links = links.unionByName(_links_by_neighbours(members, distance))
    labels = settled(component_labels(links).withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint"))
    named = labels.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    groups = distinct.join(
        labels.join(named, "component").select("fingerprint", "linked_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Keep one document of each group that ``near_duplicates`` finds, with all its columns.

    The document with the smallest id stays; one without an id stays only if
    its whole group has none.  Of rows with equal id and text one stays.  Rows
    with equal ids and different texts are judged one by one.
    """
    columns = docs.columns
    # A row is known by its id and text; the struct keeps its columns apart from the key.
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.struct(*columns).alias("doc"))
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = near_duplicates(texts, "key", "text", **settings)
    groups = found.groupBy("key").agg(F.min("component_id").alias("component"), F.count("*").alias("rows"))
    ids = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id")).distinct()
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = groups.join(ids, "key").groupBy("component").agg(F.min_by(F.struct("key", "rows"), order).alias("first"))
    first = settled(first.select("first.*"))
    others = groups.join(first.where("rows = 1"), "key", "left_anti").select("key")
    single = keyed.join(others, "key", "left_anti")
    repeated = keyed.join(first.where("rows > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("doc.*")
