"""Packing tokenized documents into training sequences by multiway differencing.

Each document becomes its token ids and an end id.  Whole windows are cut off first;
what remains is cut into pieces of at most half a window.  Pieces are gathered until
they fill a few hundred windows and then divided by Karmarkar-Karp differencing:
partial partitions are merged, the fullest windows of one with the emptiest of the
other, always the two with the largest imbalance first.  That leaves near-equal
windows; while the fullest exceeds the capacity, one more window is opened.

Packing happens inside each task as it reads its part of the table, so no text or
token is shuffled, a hot source is spread like any other rows, and a task holds one
group of pieces at a time.  Sequence ids count up within a partition, with the
partition number in the upper bits; a task that runs again gives the same ids.

Rules for odd rows: a null text counts as empty and is packed as its end id alone;
rows that repeat are packed each; a null doc_id is kept; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .bytepairs import SPLIT, read_ranks, share_file
from .common import table, text_or_empty, tokenizer_file

CAPACITY = 1024
GROUP_WINDOWS = 384
END_ID = 0
_TOKENIZERS: dict[str, tiktoken.Encoding] = {}
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "tokens binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("tokens", pa.binary())])


def divide(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size after Karmarkar-Karp differencing into ``windows`` parts."""
    n = len(sizes)
    heap, first, second = [], [], []
    for i, size in enumerate(sizes):
        loads, members = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[0], members[0] = size, i
        heap.append((-int(size), i, loads, members))
    heapq.heapify(heap)
    merges = 0
    while len(heap) > 1:
        _, _, full, a = heapq.heappop(heap)
        _, _, empty, b = heapq.heappop(heap)
        loads, b = full + empty[::-1], b[::-1]
        both = np.flatnonzero((a >= 0) & (b >= 0))
        members = np.maximum(a, b)
        members[both] = n + len(first) + np.arange(len(both))
        first += a[both].tolist()
        second += b[both].tolist()
        order = np.argsort(-loads, kind="stable")
        loads, members = loads[order], members[order]
        loads -= loads[-1]
        merges += 1
        heapq.heappush(heap, (-int(loads[0]), n + merges, loads, members))
    found = np.zeros(n, np.int64)
    for window, top in enumerate(heap[0][3].tolist() if heap else []):
        stack = [top] if top >= 0 else []
        while stack:
            node = stack.pop()
            if node < n:
                found[node] = window
            else:
                stack += [first[node - n], second[node - n]]
    return found


def fit_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """Near-equal windows, as few as differencing can keep within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = divide(sizes, windows)
        if np.bincount(found, sizes, windows).max() <= capacity:
            return found
        windows += 1


def _tokenizer(raw: bytes) -> tiktoken.Encoding:
    key = hashlib.sha256(raw).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = tiktoken.Encoding(key, pat_str=SPLIT, mergeable_ranks=read_ranks(raw), special_tokens={})
    return _TOKENIZERS[key]


def pack_partition(texts: Iterator[tuple[int | None, str]], tokenizer: tiktoken.Encoding, first_sequence: int,
                   capacity: int = CAPACITY, group_windows: int = GROUP_WINDOWS) -> Iterator[list[tuple]]:
    """Yield lists of piece rows for the (doc_id, text) pairs of one task."""
    sequence, rows, loose, waiting = first_sequence, [], [], 0
    piece = max(1, capacity // 2)
    for doc_id, text in texts:
        ids = np.append(tokenizer.encode_to_numpy(text, disallowed_special=()), END_ID).astype("<u4")
        whole = len(ids) // capacity * capacity
        for at in range(0, whole, capacity):
            rows.append((doc_id, at, capacity, len(ids), sequence, 0, ids[at:at + capacity].tobytes()))
            sequence += 1
        for at in range(whole, len(ids), piece):
            part = ids[at:at + piece]
            loose.append((doc_id, at, len(part), len(ids), part.tobytes()))
            waiting += len(part)
        if waiting >= group_windows * capacity:
            packed, used = _fill(loose, sequence, capacity)
            rows += packed
            sequence, loose, waiting = sequence + used, [], 0
        if len(rows) >= 4 * group_windows:
            yield rows
            rows = []
    if loose:
        rows += _fill(loose, sequence, capacity)[0]
    yield rows


def _fill(loose: list[tuple], sequence: int, capacity: int) -> tuple[list[tuple], int]:
    windows = fit_windows([p[2] for p in loose], capacity)
    offsets, rows = [0] * (int(windows.max()) + 1), []
    for (doc_id, start, length, total, tokens), w in zip(loose, windows.tolist()):
        rows.append((doc_id, start, length, total, sequence + w, offsets[w], tokens))
        offsets[w] += length
    return rows, len(offsets)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack doc_id and text into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (ids of the document before it), length,
    doc_tokens, sequence_id, offset in the sequence, and the ids as little-endian
    unsigned 32-bit integers in ``tokens``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    raw = share_file(spark, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column(0), b.column(1)))
        first = TaskContext.get().partitionId() << 33
        for rows in pack_partition(pairs, _tokenizer(raw.value), first, capacity):
            columns = zip(*rows) if rows else [[] for _ in _ARROW]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, PIECES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place and the crc32 of its ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packed pieces of the documents given, token ids included."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
