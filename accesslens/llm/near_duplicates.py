"""Documents that share most of their word n-grams, found by an exact Jaccard join.

A document is the set of its distinct five-word shingles; two documents link when
at least 75 % of their joint shingles are common to both. All links between
different sets are found, without comparing all documents of a large group:

1. Equal sets become one node.
2. Every set is put into one global order, rare shingles first. Two sets that
   link must share a shingle within the first quarter of that order. These first
   shingles are the top branches of a prefix tree: shuffling them by shingle
   brings together the sets that meet in a branch.
3. In each branch all sets are compared with one of them, and those that are still
   in different components with up to ``PIVOTS`` more. This ties large groups of
   near copies together with few comparisons.
4. Only sets of a branch that are still in different components can hold more
   links. Those pairs are compared too, in the first branch where they meet: all
   that two sets share lies below it, so a pair is left out where the lengths that
   remain there cannot reach the threshold.

Pairs are first held against outlines of their sets: bitmaps of two to four bits per
shingle, in which every shingle flips one bit. Bits that differ prove shingles that
differ, which rules out most pairs without reading their sets.

A comparison stores the partners of one set in a prefix tree, walks it once
sharing the overlap of common beginnings, and leaves a subtree when what remains
is too short.

How frequent shingles are is estimated with a table of ``BUCKETS`` numbers, whatever
the size of the corpus: shingles whose hashes end alike share a number. Passages that
many documents quote thus come late in the order and open no branches. The order
affects cost only, not results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.components import components
from accesslens.llm.tables import ROW, documents, kept, numbered

SHINGLE = 5
PERCENT = 75
PIVOTS = 16
BUCKETS = 1 << 24
BLOCK_BYTES = 64 << 20
MARK_BITS = 1 << 28


def shingle_sets(texts: W.Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle, sorted by both. A text with
    fewer than ``size`` words has one shingle, all its words; without words none."""
    words = W.words(texts, lower=True)
    first, found = W.windows(words, size)
    docs, hashes = [words.doc[first]], [found]
    counts = np.bincount(words.doc, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        total = np.full(len(short), n, np.uint64)
        for k in range(n):
            total = W.mixed(total + words.hash[starts[short] + k])
        docs.append(short)
        hashes.append(total)
    doc, found = np.concatenate(docs), np.concatenate(hashes).view(np.int64)
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new]


def _node(doc: np.ndarray, found: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each document's set and the number that stands for the set."""
    sizes = np.bincount(doc, minlength=n)
    total = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(W.mixed(found.view(np.uint64)), out=total[1:])
    end = np.cumsum(sizes)
    return sizes, W.mixed(total[end] - total[end - sizes]).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per chunk: batch, rows, document and shingle arrays, set sizes, nodes."""
    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            doc, found = shingle_sets(texts)
            yield batch, rows, doc, found, *_node(doc, found, len(texts))


def _unseen(nodes: np.ndarray, sizes: np.ndarray, seen: set) -> np.ndarray:
    """Marks the first document of each non-empty set that the task meets."""
    out = np.zeros(len(nodes), bool)
    for i in np.flatnonzero(sizes).tolist():
        if (node := int(nodes[i])) not in seen:
            seen.add(node)
            out[i] = True
    return out


def outlines(doc: np.ndarray, found: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap for each set. Its length is a power of two of at least 64 bits and
    twice the set's size; bit i tells whether an odd number of shingles fell on i."""
    width = np.int64(1) << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    start = np.cumsum(width) - width
    flips = np.bincount(start[doc] + (found & (width[doc] - 1)), minlength=int(width.sum()))
    ends = np.append(start, width.sum()) // 8
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.packbits(flips & 1, bitorder="little"))])


def may_link(a: bytes, size_a: int, b: bytes, size_b: int) -> bool:
    """False only if the outlines prove that two sets do not link. The longer
    bitmap is folded to the length of the shorter."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    differ = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())
    return (100 + PERCENT) * ((size_a + size_b - differ) // 2) >= PERCENT * (size_a + size_b)


def _rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("outline_a", "size_a", "outline_b", "size_b")]
        maybe = pa.array([may_link(*x) for x in zip(*columns, strict=True)], pa.bool_())
        yield batch.select(["a", "b"]).filter(maybe)


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, rows, doc, found, sizes, nodes in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")[rows], batch.column("text_key")[rows], pa.array(sizes.astype(np.int64)),
             pa.array(nodes, mask=sizes == 0), outlines(doc, found, sizes)],
            names=["doc_id", "text_key", "n_shingles", "node", "outline"])


def _repeated_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of the shingles that several sets of a block of documents hold, with counts."""
    seen: set = set()
    held, size = [], 0

    def repeated() -> pa.RecordBatch:
        every = np.concatenate(held)
        held.clear()
        every.sort()  # in place, as a block takes much memory
        found, further = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found & (BUCKETS - 1)), pa.array(further + 1)], names=["bucket", "n"])

    for _, _, doc, found, sizes, nodes in _sets(batches):
        held.append(found[_unseen(nodes, sizes, seen)[doc]])
        size += held[-1].nbytes
        if size >= BLOCK_BYTES:
            yield repeated()
            size = 0
    if held:
        yield repeated()


def frequencies(docs: DataFrame) -> np.ndarray:
    """For each bucket of shingles the binary logarithm of its count, 0 if none repeats.
    Spark packs the buckets of equal logarithm into bitmaps before they are gathered."""
    at = F.col("bucket") + 1  # the bitmap functions count from 1
    parts = docs.mapInArrow(_repeated_in_blocks, "bucket long, n long").groupBy("bucket").agg(
        F.floor(F.log2(F.sum("n"))).cast("int").alias("level")).groupBy("level", F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    out = np.zeros((BUCKETS >> 15, 1 << 15), np.uint8)
    for level, part, bits in zip(*(parts[c].to_pylist() for c in ("level", "part", "bits")), strict=True):
        out[part - 1] += np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little") * np.uint8(level)
    return out.reshape(-1)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def branches(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``shingle, node, size, position`` for the first shingles of every set."""
    order = docs.sparkSession.sparkContext.broadcast(levels)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for _, _, doc, found, sizes, nodes in _sets(batches):
            new = _unseen(nodes, sizes, seen)[doc]
            doc, found = doc[new], found[new]
            turn = np.lexsort((order.value[found & (BUCKETS - 1)], doc))  # keeps the order of hashes within
            doc, found = doc[turn], found[turn]
            position = np.arange(len(doc)) - np.searchsorted(doc, doc)
            size = sizes[doc]
            early = position <= size - -(-PERCENT * size // 100)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[early]), pa.array(nodes[doc[early]]), pa.array(size[early].astype(np.int32)),
                 pa.array(position[early].astype(np.int32))], names=["shingle", "node", "size", "position"])

    return docs.mapInArrow(first_shingles, "shingle long, node long, size int, position int")


def common_counts(probe: np.ndarray, partners: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """How many elements each partner shares with ``probe``, or -1 where the two
    cannot link. All sets are sorted.

    The partners form a prefix tree, visited depth first: sorted partners follow
    each other as the tree's branches do, and the overlap of the beginning that
    two neighbours share is taken over. A subtree is left when the overlap so far
    and the shorter remainder cannot reach the threshold."""
    out = [-1] * len(partners)
    keys = [np.asarray(p, ">i8").view(">u8") ^ np.uint64(1 << 63) for p in partners]  # bytes sort as the numbers do
    keys = [k.astype(">u8").tobytes() for k in keys]
    before, hits = np.empty(0, np.int64), np.zeros(1, np.int64)
    for i in sorted(range(len(partners)), key=keys.__getitem__):
        own = np.asarray(partners[i])
        # links need at least percent / (100 + percent) of both sizes in common
        need = -(-percent * (len(probe) + len(own)) // (100 + percent))
        m = min(len(before), len(own))
        differ = before[:m] != own[:m]
        depth = int(differ.argmax()) if differ.any() else m
        overlap = int(hits[depth])
        passed = int(np.searchsorted(probe, own[depth - 1], "right")) if depth else 0
        if overlap + min(len(own) - depth, len(probe) - passed) < need:
            before, hits = own[:depth], hits[:depth + 1]
            continue
        more = overlap + np.cumsum(_is_in(own[depth:], probe))
        before, hits = own, np.concatenate([hits[:depth + 1], more])
        if hits[-1] >= need:
            out[i] = int(hits[-1])
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        sets = []
        for name in ("set_a", "set_b"):
            column = batch.column(name)
            flat = column.flatten().to_numpy()
            ends = np.cumsum(column.value_lengths().to_numpy())
            sets.append(np.split(flat, ends[:-1]))
        linked = np.zeros(len(a), bool)
        bounds = [0, *(np.flatnonzero(a[1:] != a[:-1]) + 1).tolist(), len(a)]
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            linked[first:last] = np.array(common_counts(sets[0][first], sets[1][first:last])) >= 0
        yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set = set()
    for batch, rows, doc, found, sizes, nodes in _sets(batches):
        new = _unseen(nodes, sizes, seen)
        ends = np.concatenate([[0], np.cumsum(sizes[new])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key")[rows].filter(pa.array(new)), pa.array(nodes[new]),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(found[new[doc]]))], names=["text_key", "node", "set"])


def marks(keys: DataFrame) -> np.ndarray:
    """A bitmap in which the low bits of every ``text_key`` of ``keys`` set one bit. It
    has at least 16 bits a key, but never more than ``MARK_BITS``, which are 32 MB."""
    bits = min(MARK_BITS, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
    at = F.col("text_key").bitwiseAND(F.lit(bits - 1)) + 1  # the bitmap functions count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow().to_pydict()
    out = np.zeros((bits >> 15, 4096), np.uint8)
    for part, found in zip(parts["part"], parts["bits"], strict=True):
        out[part - 1] = np.frombuffer(found, np.uint8)
    return out.reshape(-1)


def texts_of(docs: DataFrame, keys: DataFrame, shaped=iter, schema: str = "text_key long, text string") -> DataFrame:
    """The texts whose key is in ``keys``, or what ``shaped`` makes of them, with their keys. A
    bitmap of the keys keeps most other texts, and further copies within a task, out of the
    shuffle; the join makes it exact. ``shaped`` runs in the same Python process."""
    marked = docs.sparkSession.sparkContext.broadcast(marks(keys))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            key = batch.column("text_key").to_numpy()
            at = key & (8 * len(marked.value) - 1)
            hit = marked.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(_unseen(key, hit, seen)))

    return docs.select("text_key", "text").mapInArrow(lambda batches: shaped(likely(batches)), schema).join(keys, "text_key", "left_semi")


def linked_pairs(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of nodes ``a, b`` whose sets really link. Only texts that stand
    for a node of some likely pair are read again; one text does for equal sets."""
    def side(of: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
        return of.select(F.col("node").alias(name), *(F.col(c).alias(f"{new}_{name}") for c, new in columns.items()))

    outlined = {"outline": "outline", "n_shingles": "size"}
    likely = kept(pairs.join(side(nodes, "b", outlined), "b").join(side(nodes, "a", outlined), "a")
                  .mapInArrow(_rule_out, "a long, b long"), "likely-pairs")
    wanted = likely.select(F.col("a").alias("node")).union(likely.select(F.col("b").alias("node"))).distinct()
    keys = kept(nodes.join(wanted, "node", "left_semi").select("text_key").distinct(), "text-keys")
    sets = kept(texts_of(docs, keys, _list_sets, "text_key long, node long, set array<long>").select("node", "set")
                .dropDuplicates(["node"]), "shingle-sets")
    both = likely.join(side(sets, "b", {"set": "set"}), "b").join(side(sets, "a", {"set": "set"}), "a")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a long, b long")


def _within_reach(a: str, b: str, first: bool = False) -> Column:
    """Whether two sets that meet in a branch can still link: what they may share
    before it, and the shorter remainder from the branch on. Whatever two sets
    share before a branch is itself a branch where they meet, so ``before``, the
    number of a set's earlier branches with company, bounds the first part. It is
    nothing in the ``first`` branch where they meet."""
    sizes = [F.col(f"{a}.size"), F.col(f"{b}.size")]
    positions = [F.col(f"{a}.position"), F.col(f"{b}.position")]
    reach = F.least(*(n - i for n, i in zip(sizes, positions, strict=True)))
    if not first:
        reach += F.least(f"{a}.before", f"{b}.before")
    return (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)) & (
        (100 + PERCENT) * reach >= PERCENT * (sizes[0] + sizes[1]))


def _open_branches(met: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The branches whose sets are in several components, with the ``component`` of each set."""
    if groups is None:
        return met.withColumn("component", F.col("node"))
    branch = Window.partitionBy("shingle")
    grouped = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return kept(grouped.withColumn("least", F.min("component").over(branch)).withColumn("most", F.max("component").over(branch))
                .where(F.col("least") != F.col("most")).drop("least", "most"), "open-branches")


def _merged(met: DataFrame) -> DataFrame:
    """Of branches that hold the same sets, as those of a shared passage do, the first stays.
    It is the first in each of the sets, and so the one with the least position in any."""
    members = met.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("position").alias("least"), *(
        F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"hash_{i}") for i in range(2)))
    first = members.groupBy("sets", "hash_0", "hash_1").agg(F.min_by("shingle", "least").alias("shingle"))
    return met.join(first.select("shingle"), "shingle")


def _pivot_pairs(met: DataFrame, pivots: int) -> DataFrame:
    """Pairs ``a, b`` of up to ``pivots`` sets of each branch with those in other components.
    A pivot has few shingles of its own, as the original of a group of changed copies
    does; it links to most of them."""
    chosen = met.groupBy("shingle", F.pmod(F.xxhash64("node"), F.lit(pivots)).alias("slot")).agg(
        F.min(F.struct(F.col("position") - F.col("before"), "node", "size", "position", "before", "component")).alias("x"))
    a, b = chosen.select("shingle", "x.*").alias("a"), met.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & _within_reach("a", "b")).select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def _remaining_pairs(met: DataFrame) -> DataFrame:
    """All pairs ``a, b`` in different components that can link. Of the branches where two
    sets meet, only those count that may be the first. So the many sets that share a frequent
    passage behind shingles of their own are not paired with each other."""
    a, b = met.alias("a"), met.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.component") != F.col("b.component")) & _within_reach("a", "b", first=True)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable over links. Null and empty texts
    have no shingles and link with nothing: they carry their own doc_id. Rows
    without doc_id take part; a component of such rows alone has a null id.
    Repeated rows are equal sets. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    listed = kept(docs.mapInArrow(
        _list_nodes, "doc_id long, text_key long, n_shingles long, node long, outline binary"), "nodes")
    nodes = listed.where(F.col("node").isNotNull()).dropDuplicates(["node"])

    branch = Window.partitionBy("shingle")
    met = branches(docs, frequencies(docs)).withColumn("first", F.min("node").over(branch)).withColumn("last", F.max("node").over(branch)).where(
        F.col("first") != F.col("last")).drop("first", "last").dropDuplicates(["shingle", "node"])
    earlier = F.row_number().over(Window.partitionBy("node").orderBy("position")) - 1
    met = kept(_merged(kept(met.withColumn("before", earlier), "company")), "branches")

    links, groups = None, None
    for pivots in (1, PIVOTS, None):
        still_open = _open_branches(met, groups)
        pairs = _pivot_pairs(still_open, pivots) if pivots else _remaining_pairs(still_open)
        found = kept(linked_pairs(docs, nodes, pairs), "links")
        links = found if links is None else links.union(found)
        groups = components(links)

    ids = listed.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("id")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    named = ids.join(names, "component").select("node", "component_id")
    return listed.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicate_groups(documents(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group stays, the one with the smallest id, with its columns
    unchanged. A row without an id stays only where no row of its group has one."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.withColumn("doc_id", F.col(ROW))).select(F.col("doc_id").alias(ROW), "component_id")
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    return rows.join(first, ROW, "left_semi").select(*docs.columns)
