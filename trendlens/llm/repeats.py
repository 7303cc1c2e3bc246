"""Finding windows of text that also start in an earlier document.

A *window* is a fixed number of consecutive units (bytes or words) of one
document.  The search removes every window whose content also starts in a
document with a smaller id.  It works on packed blocks of documents and
exchanges fingerprints between them, so one passage that fills a third of the
corpus costs one entry per block, not one per document:

1. Each block names its windows' *anchors*.  An anchor is a symbol inside the
   window that depends on the window's content alone, so equal windows have
   equal anchors.  Neighbouring windows with one anchor form a *segment*.
   The block sends one entry per distinct segment to the task that owns the
   anchor's range of names.
2. That task answers each entry: a smaller document holds the same segment
   (all its windows go), or the anchor also occurs in other segments (their
   windows may still be partly equal), or neither.
3. Segments of the second kind are refined: the smallest document of each
   sends its single windows through the same exchange.
4. Each block applies both answers to its documents.

The callers supply the reader that finds anchors: see ``suffixes`` for bytes
and ``passages`` for words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendlens.llm.staging import settled

# Text bytes per packed block: bounds a Python worker's memory.
BLOCK_BYTES = 2 << 20
# Blocks whose entries one comparing task takes on average.
BLOCKS_PER_RANGE = 2

BLOCKS = "block long, rows binary"
ENTRIES = "part long, block long, first binary, second binary, owner binary"
ANSWERS = "block long, part long, refined boolean, codes binary"

SMALLER_ELSEWHERE = 1  # a smaller document holds the same content
SHARED_ANCHOR = 2  # the anchor also occurs with other content

_NAME_BITS = np.uint64(16)  # names travel without their lowest 16 bits


@dataclass
class Windows:
    """The windows of one block, grouped into segments that share an anchor."""

    row: np.ndarray  # document (row of the block) of each segment
    first: np.ndarray  # first window start of each segment
    last: np.ndarray  # last window start of each segment
    anchor: np.ndarray  # name of the shared anchor
    named: Callable[[np.ndarray], np.ndarray]  # names of the windows that start at given positions
    size: int  # units in the block


Reader = Callable[[pa.Array], Windows]


def plain_array(column: pa.ChunkedArray) -> pa.Array:
    """The column as one large-binary array, nulls as empty texts."""
    whole = pa.chunked_array(column.chunks, type=column.type).cast(pa.binary()).cast(pa.large_binary())
    joined = whole.combine_chunks()
    joined = joined if isinstance(joined, pa.Array) else pa.concat_arrays(joined.chunks)
    return joined.fill_null(b"")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end with 64 bytes of padding, and the offsets of the texts."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.zeros(int(offsets[-1] - offsets[0]) + 64, dtype=np.uint8)
    if texts.buffers()[2] is not None:
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
        buffer[:-64] = data[offsets[0] : offsets[-1]]
    return buffer, offsets - offsets[0]


def segments_of(anchors: np.ndarray, begins: np.ndarray, ends: np.ndarray, longest: int, named, size: int) -> Windows:
    """Group neighbouring windows with equal anchors.

    ``anchors`` has a name for the window at each position; document i has
    windows from ``begins[i]`` up to ``ends[i]``.  A repetitive text can hold
    one anchor for long, so a segment is cut at every ``longest`` windows.
    """
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[begins[begins < len(new)]] = True
    new[ends[ends < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    row = np.searchsorted(begins, first, "right") - 1
    inside = first < ends[row]
    first, last, row = first[inside], last[inside], row[inside]
    pieces = (last - first) // longest + 1
    if (pieces > 1).any():
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        row, end = np.repeat(row, pieces), np.repeat(last, pieces)
        first = np.repeat(first, pieces) + nth * longest
        last = np.minimum(first + longest - 1, end)
    return Windows(row, first, last, anchors[first], named, size)


def packed_blocks(docs: DataFrame, text_col: str, block_bytes: int) -> DataFrame:
    """The documents in compressed blocks of about ``block_bytes`` of text, kept on disk."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        number = (task.partitionId() if task else 0) << 32
        held, size = [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            table = pa.Table.from_batches(held).combine_chunks()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                names=["block", "rows"],
            )

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text_col))), 0)
            ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64) + 16)
            at = 0
            while at < batch.num_rows:
                before = int(ends[at - 1]) if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, before + block_bytes - size, "right")))
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1]) - before
                at = stop
                if size >= block_bytes or at < batch.num_rows:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return docs.mapInArrow(pack, BLOCKS).repartition("block").persist(StorageLevel.DISK_ONLY)


def unpacked(table: pa.Table) -> pa.Table:
    """The documents of a packed block."""
    return pa.ipc.open_stream(table.column("rows")[0].as_buffer()).read_all()


def owners(rows: pa.Table, id_col: str) -> np.ndarray:
    """Document ids for comparison; a missing id counts as larger than every other."""
    ids = rows.column(id_col).cast(pa.int64())
    return pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy().astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Values byte by byte: first all lowest bytes, and so on, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


@dataclass
class Entries:
    """Distinct (first, second) names of a block, each with its smallest owner."""

    order: np.ndarray  # items sorted by first, second, owner
    of: np.ndarray  # entry of each sorted item
    first: np.ndarray
    second: np.ndarray
    owner: np.ndarray

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, owner: np.ndarray) -> Entries:
        first = (first >> _NAME_BITS).astype(np.int64)
        second = (second >> _NAME_BITS).astype(np.int64)
        order = np.lexsort((owner, second, first))
        first, second, owner = first[order], second[order], owner[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        return cls(order, np.cumsum(new) - 1, first[new], second[new], owner[new])

    def sent(self, block: int, parts: int) -> Iterator[dict]:
        """One row for each range of names that has entries."""
        part = ((self.first >> 24) * parts) >> 24
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield {
                "part": int(part[a]),
                "block": block,
                "first": _planes(np.diff(self.first[a:b], prepend=0)),
                "second": _planes(self.second[a:b]),
                "owner": _planes(self.owner[a:b]),
            }

    def removed(self, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Whether each item's content also lies in a document smaller than its owner."""
        out = np.zeros(len(self.order), dtype=bool)
        out[self.order] = (owner[self.order] > self.owner[self.of]) | ((codes[self.of] & SMALLER_ELSEWHERE) > 0)
        return out


def _compared(group: pa.Table) -> pa.Table:
    """Answer the entries of one range of names."""
    fragments = [
        (np.cumsum(_from_planes(a)), _from_planes(b), _from_planes(c))
        for a, b, c in zip(*(group.column(x).to_pylist() for x in ("first", "second", "owner")), strict=True)
    ]
    first, second, owner = (np.concatenate(x) for x in zip(*fragments, strict=True))
    order = np.lexsort((owner, second, first))
    first, second, owner = first[order], second[order], owner[order]
    new_name = np.ones(len(order), dtype=bool)
    new_name[1:] = first[1:] != first[:-1]
    new_pair = new_name.copy()
    new_pair[1:] |= second[1:] != second[:-1]
    names, pairs = np.flatnonzero(new_name), np.flatnonzero(new_pair)
    name_of, pair_of = np.cumsum(new_name) - 1, np.cumsum(new_pair) - 1
    smaller = owner > owner[pairs][pair_of]
    contents = np.add.reduceat(new_pair.astype(np.int64), names)
    shared = (contents > 1) & (np.minimum.reduceat(owner, names) < np.maximum.reduceat(owner, names))
    codes = np.empty(len(order), dtype=np.uint8)
    codes[order] = smaller * SMALLER_ELSEWHERE + (~smaller & shared[name_of]) * SHARED_ANCHOR
    ends = np.cumsum([len(x[0]) for x in fragments])[:-1]
    return pa.table({
        "block": group.column("block"),
        "part": group.column("part"),
        "codes": pa.array([x.tobytes() for x in np.split(codes, ends)], pa.binary()),
    })


def _answers(entries: DataFrame, refined: bool) -> DataFrame:
    def answer(group: pa.Table) -> pa.Table:
        table = _compared(group)
        return table.add_column(2, "refined", pa.array([refined] * len(table), pa.bool_()))

    return settled(entries.groupBy("part").applyInArrow(answer, ANSWERS))


def _codes(answers: pa.Table, refined: bool) -> np.ndarray:
    """A block's answers in the order in which its entries were sent."""
    rows = [x for x in answers.to_pylist() if x["refined"] == refined]
    data = b"".join(x["codes"] for x in sorted(rows, key=lambda x: x["part"]))
    return np.frombuffer(data, dtype=np.uint8)


def _segments(windows: Windows, ids: np.ndarray) -> tuple[Entries, np.ndarray]:
    """The block's distinct segments; a segment's content is named by its outermost windows."""
    owner = ids[windows.row]
    content = windows.named(windows.first) * np.uint64(31) + windows.named(windows.last)
    content ^= (windows.last - windows.first).astype(np.uint64) << np.uint64(40)
    return Entries.build(windows.anchor, content, owner), owner


def _opened(windows: Windows, segments: Entries, owner: np.ndarray, codes: np.ndarray):
    """Single windows of the segments that share their anchor with other content: start and owner."""
    item = segments.order
    wanted = item[((codes[segments.of] & SHARED_ANCHOR) > 0) & (owner[item] == segments.owner[segments.of])]
    length = windows.last[wanted] - windows.first[wanted] + 1
    begin = np.repeat(windows.first[wanted] - (np.cumsum(length) - length), length)
    return begin + np.arange(len(begin)), np.repeat(owner[wanted], length)


def _single(windows: Windows, starts: np.ndarray, owner: np.ndarray) -> Entries:
    names = windows.named(starts)
    return Entries.build(names, names << np.uint64(40), owner)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which units lie in one of the ranges."""
    depth = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(depth)[:size] > 0


def without_repeats(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    reader: Reader,
    span: int,
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: T.StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark every unit covered by a repeated window and let ``finish`` build the result rows.

    ``reader`` finds the windows of ``span`` units in a block's texts.
    ``finish`` gets a block's documents and one flag per unit, and returns
    rows of ``schema``.
    """
    blocks = packed_blocks(docs, text_col, block_bytes)
    parts = blocks.count() // BLOCKS_PER_RANGE + 1
    entry_schema = pa.schema([
        ("part", pa.int64()), ("block", pa.int64()), ("first", pa.binary()), ("second", pa.binary()), ("owner", pa.binary()),
    ])

    def opened(rows: pa.Table):
        windows = reader(plain_array(rows.column(text_col)))
        segments, owner = _segments(windows, owners(rows, id_col))
        return windows, segments, owner

    def send_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, segments, _ = opened(unpacked(pa.Table.from_batches([batch.slice(i, 1)])))
                sent = list(segments.sent(batch.column(0)[i].as_py(), parts))
                yield from pa.Table.from_pylist(sent, entry_schema).to_batches()

    def send_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return entry_schema.empty_table()
        windows, segments, owner = opened(unpacked(block))
        starts, owner = _opened(windows, segments, owner, _codes(answers, False))
        sent = _single(windows, starts, owner).sent(block.column("block")[0].as_py(), parts)
        return pa.Table.from_pylist(list(sent), entry_schema)

    def apply_answers(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpacked(block)
        windows, segments, owner = opened(rows)
        flags = np.zeros(windows.size, dtype=bool)
        if len(answers):
            codes = _codes(answers, False)
            gone = segments.removed(codes, owner)
            starts, single_owner = _opened(windows, segments, owner, codes)
            single = _single(windows, starts, single_owner)
            repeated = starts[single.removed(_codes(answers, True), single_owner)]
            flags = _covered(
                np.concatenate([windows.first[gone], repeated]),
                np.concatenate([windows.last[gone], repeated]) + span,
                windows.size,
            )
        return finish(rows, flags)

    segments = _answers(blocks.mapInArrow(send_segments, ENTRIES), refined=False)
    by_block = blocks.groupBy("block")
    windows = _answers(by_block.cogroup(segments.groupBy("block")).applyInArrow(send_windows, ENTRIES), refined=True)
    answers = segments.unionByName(windows)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(apply_answers, schema)


def result_schema(docs: DataFrame, added: str) -> T.StructType:
    """The documents' columns and ``added`` ones; an added column replaces one of its name."""
    new = T._parse_datatype_string(added)
    taken = {x.name.lower() for x in new.fields}
    return T.StructType([x for x in docs.schema.fields if x.name.lower() not in taken] + new.fields)


def result_rows(rows: pa.Table, added: dict[str, pa.Array]) -> pa.Table:
    """A block's documents with ``added`` columns, as ``result_schema`` names them."""
    taken = {x.lower() for x in added}
    rows = rows.select([x for x in rows.column_names if x.lower() not in taken])
    for name, values in added.items():
        rows = rows.append_column(name, values)
    return rows
