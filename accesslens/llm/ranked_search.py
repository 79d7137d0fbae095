"""Ranked search for texts that share rare terms, over an index of all documents.

The index is a table of blocks. A block covers some hundred or thousand documents and
holds a K2-treap: a quadtree over the grid of terms and documents in which every cell
knows the largest impact inside it, empty cells are left out and a cell with a single
entry is not divided further. An item's terms descend together, each along its own row,
over the same range of documents. The sum of the largest impacts on their paths bounds the
score of every document in the range, so the most promising ranges are halved first and
ranges below the best scores found so far are never opened. Results are exact.

Documents are read twice, for the totals that impacts depend on and for the index.
Blocks are searched where they are read; only the best documents of each task are
shuffled. Items are searched in groups of bounded size, so there may be any number.

Null and empty texts have no terms, count in no total and are never found. Equal rows are
found one by one; a null doc_id comes last among equal scores. Items without terms have
no result, and repeated items repeat theirs. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.tables import documents, kept
from accesslens.sources.tables import read_table

BLOCK_TERMS = 1 << 19
ITEM_BYTES = 4 << 20
#: Paths of terms followed at a time, over all items and ranges.
PATHS = 1 << 19
MAX_BEAM = 32
NO_ID = np.iinfo(np.int64).max

#: ASCII letters and digits, and every byte of a character beyond ASCII.
TERM = W.LETTER.copy()
TERM[48:58] = True

BLOCK = "height int, doc_ids binary, terms binary, term_rows binary, frequencies binary, masks binary, maxima binary, rows binary, columns binary"


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, W.Texts]]:
    """Texts of bounded size with their row numbers; a long one comes in parts that
    end between terms."""
    for rows, texts in W.chunks(column):
        start, size = 0, len(texts.data)
        if size <= W.CHUNK_BYTES:
            yield np.arange(rows.start, rows.stop), texts
            continue
        while start < size:
            end = min(start + W.CHUNK_BYTES, size)
            while end < size and TERM[texts.data[end]]:
                end += 1
            yield np.array([rows.start]), W.Texts(texts.data[start:end], np.array([0, end - start]))
            start = end


def _terms(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term."""
    start, end, text = W.ranges(TERM[texts.data], texts.offsets)
    return text, W.ByteHashes(W.LOWER[texts.data]).of(start, end)


def corpus_totals(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and all their terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            for rows, texts in _slices(batch.column(0)):
                np.add.at(n, rows, np.bincount(W.ranges(TERM[texts.data], texts.offsets)[2], minlength=len(rows)))
            yield pa.RecordBatch.from_pydict({"docs": [int(np.count_nonzero(n))], "terms": [int(n.sum())]})

    row = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _spread(x: np.ndarray) -> np.ndarray:
    """Moves bit i to bit 2 i."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def _block(ids: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, totals: tuple[int, int]) -> dict[str, list]:
    """One row of the index, from the document, hash and number of occurrences of terms."""
    lengths = np.zeros(len(ids), np.int64)
    np.add.at(lengths, doc, times)
    by_length = np.lexsort((ids, lengths))  # neighbours have similar impacts, and copies lie together
    column = np.empty(len(ids), np.int64)
    column[by_length] = np.arange(len(ids))
    terms, own = np.unique(term, return_inverse=True)
    entry = own * len(ids) + column[doc]
    order = np.argsort(entry)
    entry = entry[order]
    first = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
    tf, (own, column) = np.add.reduceat(times[order], first), np.divmod(entry[first], len(ids))

    n_docs, n_terms = totals
    norms = np.array([10 + 90 * n * n_docs // n_terms for n in lengths[by_length].tolist()])
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * norms[column])

    frequency = np.bincount(own)
    term_row = np.empty(len(terms), np.int64)
    term_row[np.argsort(-frequency, kind="stable")] = np.arange(len(terms))  # rare terms share their cells with few entries
    row = term_row[own]
    height = max(len(terms) - 1, len(ids) - 1, 1).bit_length()
    cell = _spread(row) << 1 | _spread(column)
    order = np.argsort(cell)
    cell, impact, row, column = (x[order] for x in (cell, impact, row, column))
    masks, maxima, ends, live = [], [], [], np.arange(len(cell))
    for below in range(2 * height, -1, -2):
        key = cell[live] >> below
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(first, len(live)))
        quarter = np.left_shift(1, (cell[live] >> max(below - 2, 0)) & 3)
        masks.append(np.where(size > 1, np.bitwise_or.reduceat(quarter, first), 0).astype(np.uint8))
        maxima.append(np.maximum.reduceat(impact[live], first).astype(np.int32))
        ends.append(live[first[size == 1]])
        live = live[np.repeat(size > 1, size)]
        if not len(live):
            break
    ends = np.concatenate(ends)
    arrays = {"doc_ids": ids[by_length], "terms": terms, "term_rows": term_row.astype(np.int32), "frequencies": frequency.astype(np.int32),
              "masks": np.concatenate(masks), "maxima": np.concatenate(maxima), "rows": row[ends].astype(np.int32), "columns": column[ends].astype(np.int32)}
    return {"height": [height]} | {name: [x.tobytes()] for name, x in arrays.items()}


def term_index(docs: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """The index of ``docs``, one row per block; ``totals`` are their ``corpus_totals``."""
    schema = pa.schema([("height", pa.int32())] + [(c.split()[0], pa.binary()) for c in BLOCK.split(", ")[1:]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, postings, size = [], [], 0

        def block() -> pa.RecordBatch:
            own, (doc, term, times) = np.concatenate(ids), (np.concatenate(x) for x in zip(*postings, strict=True))
            used, doc = np.unique(doc, return_inverse=True)
            return pa.RecordBatch.from_pydict(_block(own[used], doc, term, times, totals), schema)

        for batch in batches:
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
            before = sum(map(len, ids[:-1]))
            for rows, texts in _slices(batch.column("text")):
                text, term = _terms(texts)
                if len(rows) == 1:
                    term, times = np.unique(term, return_counts=True)
                    text = np.zeros(len(term), np.int64)
                else:
                    times = np.ones(len(term), np.int64)
                if size >= BLOCK_TERMS and postings[-1][0][-1] != before + rows[0]:
                    yield block()
                    postings, size = [], 0
                if len(term):
                    postings.append((before + rows[text], term, times))
                    size += len(term)
        if postings:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, BLOCK)


class Treap:
    """A block of the index, ready to be descended."""

    def __init__(self, block: dict):
        read = {"doc_ids": np.int64, "terms": np.uint64, "term_rows": np.int32, "masks": np.uint8, "maxima": np.int32}
        self.height = block["height"]
        self.doc_ids, self.terms, self.term_rows, self.masks, self.maxima = (np.frombuffer(block[c], t) for c, t in read.items())
        children = np.array([m.bit_count() for m in range(16)])
        self.first_child = 1 + np.cumsum(children[self.masks]) - children[self.masks]
        self.earlier = np.array([[(m & (1 << q) - 1).bit_count() if m >> q & 1 else -1 for q in range(4)] for m in range(16)])
        self.row, self.column = np.full((2, len(self.masks)), -1, np.int32)
        self.row[self.masks == 0] = np.frombuffer(block["rows"], np.int32)
        self.column[self.masks == 0] = np.frombuffer(block["columns"], np.int32)
        least, self.least_ids = self.doc_ids, [self.doc_ids]
        for _ in range(self.height):
            least = np.minimum(least[::2], np.append(least[1::2], [NO_ID] * (len(least) % 2)))
            self.least_ids.append(least)
        self.least_ids.reverse()
        self.level_start = np.cumsum([0, *map(len, self.least_ids)])
        self.least_ids = np.concatenate(self.least_ids)

    def least_id(self, level: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The smallest doc_id in ranges of documents; ``NO_ID`` for those beyond the last."""
        at = self.level_start[level] + column
        return np.where(at < self.level_start[level + 1], self.least_ids[np.minimum(at, len(self.least_ids) - 1)], NO_ID)

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """Grid rows of term hashes; -1 for terms that the block lacks."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.term_rows[at], -1)

    def on_row(self, node: np.ndarray, row: np.ndarray) -> np.ndarray:
        """``node``, or -1 where it holds a single entry of another row."""
        return np.where((node < 0) | (self.masks[node] == 0) & (self.row[node] != row), -1, node)

    def half(self, node: np.ndarray, row: np.ndarray, below: np.ndarray, side: int) -> np.ndarray:
        """The cells under ``node`` on ``row`` in the left or right half of its documents;
        ``below`` is the number of levels under those cells."""
        mask = self.masks[node]
        place = self.earlier[mask, 2 * (row >> below & 1) + side]
        inner = np.where(place < 0, -1, self.first_child[node] + place)
        single = np.where(self.column[node] >> below & 1 == side, node, -1)
        return self.on_row(np.where(mask == 0, single, inner), row)


@dataclass
class Best:
    """The best documents found so far for each item: higher scores, then smaller ids."""

    scores: np.ndarray
    ids: np.ndarray

    def admits(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        least = self.scores[item, -1]
        return (score > least) | (score == least) & (score > 0) & (doc_id < self.ids[item, -1])

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        k = self.scores.shape[1]
        for i in np.unique(item):
            scores = np.append(self.scores[i], score[item == i])
            ids = np.append(self.ids[i], doc_id[item == i])
            first = np.lexsort((ids, -scores))[:k]
            self.scores[i], self.ids[i] = scores[first], ids[first]


def descend(treap: Treap, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds the block's best documents for ``items`` to ``best``. ``terms`` and ``weights``
    have a row for each item; terms of weight 0 are only padding."""
    rows = np.where(weights > 0, treap.rows_of(terms), -1)
    beam = min(MAX_BEAM, max(1, PATHS // rows.size))
    own, level, column = np.arange(len(items)), np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    node = treap.on_row(np.where(rows < 0, -1, 0), rows).astype(np.int32)
    most = np.where(node < 0, 0, weights * treap.maxima[0]).sum(axis=1)
    while len(own):
        least_id = treap.least_id(level, column)
        open_ = np.flatnonzero(best.admits(items[own], most, least_id))
        order = open_[np.lexsort((least_id[open_], -most[open_], own[open_]))]
        place = np.arange(len(order)) - np.searchsorted(own[order], own[order])
        now, later = order[place < beam], order[place >= beam]
        parts = [[x[later] for x in (own, level, column, most, node)]]
        opened = node[now]
        at, term = np.nonzero(opened >= 0)
        path, item = opened[at, term], own[now][at]
        row, weight, below = rows[item, term], weights[item, term], treap.height - 1 - level[now]
        for side in (0, 1):
            cell = treap.half(path, row, below[at], side)
            held = cell >= 0
            # sums stay far below 2**53, where floating point is exact
            score = np.bincount(at[held], weight[held] * treap.maxima[cell[held]], len(now)).astype(np.int64)
            half = np.full_like(opened, -1)
            half[at, term] = cell
            child = 2 * column[now] + side
            found = (below == 0) & (score > 0)
            if found.any():
                best.add(items[own[now][found]], score[found], treap.doc_ids[child[found]])
            more = (below > 0) & (score > 0)
            parts.append([own[now][more], level[now][more] + 1, child[more], score[more], half[more]])
        own, level, column, most, node = (np.concatenate(x) for x in zip(*parts, strict=True))


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Documents that hold each of the terms, which are sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, frequency in zip(batch.column(0), batch.column(1), strict=True):
                own, frequency = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(frequency.as_py(), np.int32)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, frequency[at], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    out = np.zeros(len(terms), np.int64)
    for term, n in index.select("terms", "frequencies").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _best_documents(index: DataFrame, texts: list[str], n_docs: int, k: int) -> DataFrame:
    """For each text by number, the best documents of every task."""
    data = "".join(texts).encode()
    item, term = _terms(W.Texts(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)])))
    distinct, term = np.unique(term, return_inverse=True)
    pairs = np.unique(np.stack([item, term]), axis=1)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _frequencies(index, distinct).tolist()], np.int64)

    # items with about as many terms share a matrix
    n_terms = np.bincount(pairs[0], minlength=len(texts))
    starts = np.cumsum(n_terms) - n_terms
    groups, group = [], []
    for i in np.argsort(n_terms, kind="stable"):
        if group and (len(group) + 1) * n_terms[i] > PATHS // MAX_BEAM:
            groups.append(group)
            group = []
        if n_terms[i]:
            group.append(i)
    matrices = []
    for group in filter(None, [*groups, group]):
        hashes, weight = np.zeros((len(group), n_terms[group[-1]]), np.uint64), np.zeros((len(group), n_terms[group[-1]]), np.int64)
        for line, i in enumerate(group):
            own = pairs[1, starts[i]:starts[i] + n_terms[i]]
            hashes[line, :len(own)], weight[line, :len(own)] = distinct[own], weights[own]
        matrices.append((np.array(group), hashes, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(np.zeros((len(texts), k), np.int64), np.full((len(texts), k), NO_ID))
        for batch in batches:
            for i in range(len(batch)):
                treap = Treap(batch.slice(i, 1).to_pylist()[0])
                for matrix in matrices:
                    descend(treap, *matrix, best)
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": best.ids[item, place], "score": best.scores[item, place]})

    return index.drop("frequencies").mapInArrow(search, "item long, doc_id long, score long")


def best_matches(index: DataFrame, items: DataFrame, n_docs: int, k: int = 10) -> DataFrame:
    """The ``k`` documents of the index with the highest scores above 0 for each item
    (item_id, text): item_id, rank, doc_id, score. Equal scores go by doc_id."""
    spark = items.sparkSession
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // ITEM_BYTES
    found = []
    for g in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).collect()
        if own:
            ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            best = _best_documents(index, [r.text + "\n" for r in own], n_docs, k)
            for by in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):  # no task sees all that the others found
                place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
                best = best.withColumn("rank", place).where(F.col("rank") <= k)
            found.append(best.join(F.broadcast(ids), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = documents(spark, tables_dir)
    totals = corpus_totals(docs)
    index = kept(term_index(docs, totals), "term_index", large_rows=True)
    return best_matches(index, read_table(spark, tables_dir, "benchmark"), totals[0])
