"""Packing of documents into training sequences of a few permitted lengths.

Lengths count words plus one end mark per document. Documents longer than the
largest sequence are cut at words. Pieces are packed longest first: each goes into
the open bin that it fills best; where none has room, a bin of the size with the
least cost per token it can be expected to hold is opened. At the end each bin
shrinks to the smallest permitted length that holds its contents.

Each input partition is packed by itself in windows of bounded size, in its own
order. Nothing is shuffled, a source or text that dominates the table makes no
task larger, and a mix of sources prepared upstream is found again in the bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.tables import documents

CAPACITIES = (512, 1024, 2048, 4096, 8192)
WINDOW_BYTES = 16 << 20

SCHEMA = "bin long, capacity int, position int, doc_id long, piece int, n_tokens int, text string"


def sequence_cost(capacity: int) -> float:
    """Cost of one sequence: its tokens, attention that grows with the square of
    the length, and a fixed part."""
    return capacity * (1 + capacity / 65536) + 32


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and final capacity of each bin. No length may exceed the
    largest capacity."""
    capacities = sorted(capacities)
    left = int(lengths.sum())
    bins = np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    rooms: list[tuple[int, int]] = []  # free tokens and bin, in order
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(rooms, (n, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room = min((c for c in capacities if c >= n), key=lambda c: cost(c) / min(c, left))
            b = len(filled)
            filled.append(0)
        bins[i] = b
        filled[b] += n
        left -= n
        if room > n:
            insort(rooms, (room - n, b))
    return bins, np.array(capacities, np.int64)[np.searchsorted(capacities, filled)]


def _pieces(ids: pa.Array, texts: W.Texts, most: int) -> pa.RecordBatch:
    """Documents cut into pieces of at most ``most`` tokens. The pieces of a
    document joined together are its text, white space included."""
    words = W.words(texts)
    n_words = np.bincount(words.doc, minlength=len(texts))
    counts = n_words // most + 1  # the end mark is a token of the last piece
    doc = np.repeat(np.arange(len(texts)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    first_word = np.repeat(np.cumsum(n_words) - n_words, counts) + piece * most
    length = np.minimum(np.repeat(n_words, counts) - piece * most + 1, most)
    start = texts.offsets[doc].copy()
    later = piece > 0
    # a document of exactly k * most words ends with a piece that is only the end mark
    starts = np.append(words.start, len(texts.data))
    start[later] = np.minimum(starts[first_word[later]], texts.offsets[doc[later] + 1])
    offsets = np.append(start, len(texts.data)).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(doc), pa.py_buffer(offsets), pa.py_buffer(texts.data.tobytes()))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(length.astype(np.int32)), text.cast(pa.string())],
        names=["doc_id", "piece", "n_tokens", "text"])


def packed(docs: DataFrame, capacities: Sequence[int] = CAPACITIES,
           cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """One row per piece: its bin, the bin's capacity, its position in the bin,
    document, piece number, tokens and text.

    Null and empty texts are pieces of one token. Equal rows are packed one by
    one. A new run with other input partitions may form other bins."""
    most = max(capacities)

    def window(pieces: list[pa.RecordBatch], first_bin: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(pieces).combine_chunks()
        bins, sizes = best_fit(table["n_tokens"].to_numpy(), capacities, cost)
        order = np.argsort(bins, kind="stable")
        own = bins[order]
        position = np.arange(len(own)) - np.searchsorted(own, own)
        columns = {c: table[c].take(pa.array(order)).combine_chunks() for c in table.column_names}
        columns |= {"bin": pa.array(own + first_bin), "capacity": pa.array(sizes[own].astype(np.int32)),
                    "position": pa.array(position.astype(np.int32))}
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([columns[c] for c in names], names=names), len(sizes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            for rows, texts in W.chunks(batch.column("text")):
                held.append(_pieces(batch.column("doc_id")[rows], texts, most))
                size += len(texts.data)
                if size >= WINDOW_BYTES:
                    out, n = window(held, next_bin)
                    yield out
                    next_bin, held, size = next_bin + n, [], 0
        if held:
            yield window(held, next_bin)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 tokens."""
    return packed(documents(spark, tables_dir))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` packed in the order of their rows; see ``packed``."""
    return packed(docs)
