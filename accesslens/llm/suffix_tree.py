"""Log probabilities of texts under a probabilistic suffix tree over words.

The root predicts a word by its add-one frequency among all training words. A
context of one or two preceding words becomes a node of the tree if it occurs at
least ``MIN_COUNT`` times and if the words after it differ from what the shorter
context predicts, measured by divergence and beyond chance. A word is scored at the
node with the longest suffix of the words before it. A node lists the successors
that occur ``MIN_COUNT`` times after it; what it leaves of the probability, and a
little more, goes to all other words in the proportions of its parent. Every text
ends with an end token.

The tree grows with the corpus, as the word counts do, and both stay distributed:
texts are packed into blocks, which send their different words and runs of words. Up
to ``SHARED_BLOCKS`` blocks of a task form a portion, which gets back just the counts
and nodes that it needs. A run can only be frequent if the runs within it are, and if
enough runs share the short form of its hash. Short forms are counted first, so that
bitmaps keep most rare runs out of the shuffle of whole ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.near_duplicates import marks
from accesslens.llm.splits import held_out
from accesslens.llm.tables import documents, kept

FOLDS = 7
DEPTH = 2
MIN_COUNT = 20
#: Nats per occurrence by which a context must differ from its parent.
MIN_DIVERGENCE = 0.02
#: Occurrences that each node yields to words it does not list.
YIELDED = 5.0
BLOCK_BYTES = 8 << 20
SHARED_BLOCKS = 4
END = np.uint64(1)

BLOCKS = ("portion long, doc_id array<long>, training array<boolean>, length array<int>, token array<int>, "
          "word array<long>, n array<long>")


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, many documents to a row, with the different words of
    the row and how often each occurs in its training documents."""
    first = TaskContext.get().partitionId() << 32
    held: list[tuple] = []
    size = made = 0

    def block() -> pa.RecordBatch:
        ids, training, length, hashes = zip(*held, strict=True)
        training, length = np.concatenate(training), np.concatenate(length)
        word, token = np.unique(np.concatenate(hashes), return_inverse=True)
        n = np.bincount(token[np.repeat(training, length)], minlength=len(word))
        columns = [pa.concat_arrays(ids), training, length.astype(np.int32), token.astype(np.int32), word.view(np.int64), n]
        return pa.RecordBatch.from_arrays([pa.array([first + made // SHARED_BLOCKS]), *map(_list, columns)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            w = W.words(texts, lower=True)
            length = np.bincount(w.doc, minlength=len(texts)) + 1
            hashes = np.full(int(length.sum()), END)
            hashes[np.arange(len(w.doc)) + w.doc] = w.hash
            held.append((batch.column("doc_id")[rows], batch.column("training")[rows].to_numpy(zero_copy_only=False), length, hashes))
            size += len(texts.data)
            if size >= BLOCK_BYTES:
                yield block()
                made, held, size = made + 1, [], 0
    if held:
        yield block()


def _flat(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of a run of words, from those of the run without its last and without its first word."""
    return W.mixed(context * np.uint64(0x9E3779B97F4A7C15) + suffix)


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], values[:-1]])


def grams(hashes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Hashes of the last 1, 2, ... ``depth`` + 1 words up to each position."""
    out = [hashes]
    for _ in range(depth):
        out.append(_joined(_before(out[-1]), out[-1]))
    return out


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; it is for all keys that made the bitmap."""
    at = keys.view(np.int64) & (8 * len(bitmap) - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in order. ``np.unique`` puts them in a hash table, which takes many
    times as long as sorting and ever longer as it outgrows the processor's caches."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new]


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def _sorted(table: pa.Table, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the rows that have the value, by key."""
    table = table.filter(table[value].is_valid())
    keys = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[value].to_numpy()[order]


def _places(length: np.ndarray) -> np.ndarray:
    return np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)


def _likely(blocks: DataFrame, runs, parts: int) -> np.ndarray:
    """A bitmap of the runs that may occur ``MIN_COUNT`` times; ``runs`` yields those of each
    block. They are dealt into ``parts``, a power of two, by the high bits of their hashes,
    and counted there by the low 32."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())
        for context, suffix in runs(batches):
            run = np.sort(_joined(context, suffix))
            run = np.concatenate([run[:MIN_COUNT], run[MIN_COUNT:][run[MIN_COUNT:] != run[:-MIN_COUNT]]])  # more copies tell nothing new
            ends = np.append(np.searchsorted(run, starts), len(run)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts)), pa.ListArray.from_arrays(ends, run.astype(np.uint32).view(np.int32))], names=["part", "run"])

    def counted(part: pa.Table) -> pa.Table:
        run, n = np.unique(pc.list_flatten(part["run"]).to_numpy(), return_counts=True)
        return pa.table({"text_key": run[n >= MIN_COUNT].view(np.uint32).astype(np.int64)})

    return marks(kept(blocks.mapInArrow(dealt, "part long, run array<int>").groupBy("part").applyInArrow(counted, "text_key long"), "likely-runs"))


def _successors(blocks: DataFrame, frequent: DataFrame, depth: int) -> DataFrame:
    """``context, suffix, n, gram``: the runs of ``depth`` + 1 words that occur at least
    ``MIN_COUNT`` times in training documents. ``frequent`` has the shorter runs that do."""
    blocks, context = blocks.select("training", "length", "token", "word"), blocks.sparkSession.sparkContext
    shorter = context.broadcast(marks(frequent.select(F.col("gram").alias("text_key"))))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(len(batch)):
                length = _flat(batch, "length", row)
                word = _flat(batch, "word", row).view(np.uint64)
                suffix = grams(word[_flat(batch, "token", row)], depth - 1)[-1]
                known = _marked(shorter.value, suffix)
                use = np.flatnonzero(known & np.roll(known, 1) & (_places(length) >= depth)
                                     & np.repeat(_flat(batch, "training", row), length))
                yield suffix[use - 1], suffix[use]

    likely = context.broadcast(_likely(blocks, runs, 1 << max(5, blocks.count().bit_length())))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, suffix in runs(batches):
            run = _joined(context, suffix)
            use = np.flatnonzero(_marked(likely.value, run))
            _, first, n = np.unique(run[use], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[use[first]].view(np.int64)), pa.array(suffix[use[first]].view(np.int64)), pa.array(n)],
                names=["context", "suffix", "n"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "suffix"))
            yield batch.append_column("gram", pa.array(_joined(context, suffix).view(np.int64)))

    return blocks.mapInArrow(counted, "context long, suffix long, n long").groupBy(
        "context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT).mapInArrow(
        named, "context long, suffix long, n long, gram long")


def grown(blocks: DataFrame, counts: DataFrame, total: int, different: int) -> DataFrame:
    """The suffix tree of the training documents in ``blocks``: ``gram, others, p``.
    ``counts`` has the corpus count ``total`` of every ``word``.

    A node has ``others``, the factor for words that it does not list; a node with one
    more word that it lists has ``p``, that word's probability."""
    frequent = counts.where(F.col("total") >= MIN_COUNT).select(
        F.col("word").alias("gram"), F.col("total").alias("n"), ((F.col("total") + 1) / (total + different + 1)).alias("p"))
    tree = []
    for depth in range(1, DEPTH + 1):
        after = kept(_successors(blocks, frequent, depth).join(
            frequent.select(F.col("gram").alias("suffix"), F.col("p").alias("parent")), "suffix").join(
            frequent.select(F.col("gram").alias("context"), F.col("n").alias("size")), "context"), "successors")
        nodes = kept(after.groupBy("context").agg(
            F.max("size").alias("size"), F.count(F.lit(1)).alias("different"), F.sum("n").alias("known"),
            F.least(F.sum("parent"), F.lit(1 - 1e-9)).alias("expected"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("size") / F.col("parent"))).alias("gain")).where(_diverges()).select(
            "context", ((F.col("size") - F.col("known") + YIELDED) / (F.col("size") + YIELDED) / (1 - F.col("expected"))).alias("others")), "contexts")
        listed = F.col("others").isNotNull()
        frequent = kept(after.join(nodes, "context", "left").select(
            "gram", "n", listed.alias("listed"),
            F.when(listed, F.col("n") / (F.col("size") + YIELDED)).otherwise(F.col("parent")).alias("p")), "runs")
        tree += [nodes.select(F.col("context").alias("gram"), "others", F.lit(None).cast("double").alias("p")),
                 frequent.where("listed").select("gram", F.lit(None).cast("double").alias("others"), "p")]
    return reduce(DataFrame.union, tree)


def _diverges() -> Column:
    """Kullback-Leibler divergence of a context's successors from the parent's
    prediction, all words that are not listed taken as one, against its bound and
    against what as many different successors show by chance."""
    rest = F.col("size") - F.col("known")
    gain = F.col("gain") + F.when(rest > 0, rest * F.log(rest / F.col("size") / (1 - F.col("expected")))).otherwise(0.0)
    return (gain >= MIN_DIVERGENCE * F.col("size")) & (gain >= 2 * F.col("different"))


def _wanted(blocks: DataFrame, tree: DataFrame) -> DataFrame:
    """``of, gram`` for the words of each portion and the parts of the tree that it may need."""
    shared = blocks.sparkSession.sparkContext.broadcast(marks(tree.select(F.col("gram").alias("text_key"))))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, sent = None, np.zeros(0, np.uint64)
        for batch in batches:
            for row, of in enumerate(batch.column("portion").to_pylist()):
                word = _flat(batch, "word", row).view(np.uint64)
                runs, place = grams(word[_flat(batch, "token", row)], DEPTH), _places(_flat(batch, "length", row))
                keys = [word]
                for depth in range(1, DEPTH + 1):
                    use = (place >= depth) & _marked(shared.value, runs[depth])
                    if depth == DEPTH:  # shorter runs may be contexts themselves
                        use &= _marked(shared.value, _before(runs[depth - 1]))
                    keys.append(runs[depth][use])
                keys = distinct(np.concatenate(keys))
                if of != portion:
                    portion, sent = of, keys[:0]
                keys = keys[~_find(sent, keys)[1]]
                sent = np.sort(np.concatenate([sent, keys]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), of)), pa.array(keys.view(np.int64))], names=["of", "gram"])

    return blocks.select("portion", "length", "token", "word").mapInArrow(wanted, "of long, gram long")


def _scores(base: float):
    def score(blocks: pa.Table, known: pa.Table) -> pa.Table:
        """Scores the documents of one portion with the corpus counts of its words and
        its part of the tree."""
        model = [_sorted(known, value) for value in ("total", "others", "p")]
        return pa.concat_tables(block(batch, row, *model) for batch in blocks.to_batches() for row in range(len(batch)))

    def block(batch: pa.RecordBatch, row: int, counted: tuple, nodes: tuple, successors: tuple) -> pa.Table:
        length, word = _flat(batch, "length", row).astype(np.int64), _flat(batch, "word", row).view(np.uint64)
        token = _flat(batch, "token", row)
        total = np.zeros(len(word), np.int64)
        at, found = _find(counted[0], word)
        total[found] = counted[1][at[found]]
        own = total[token]
        p = (own + 1) / base
        runs, place = grams(word[token], DEPTH), _places(length)
        for depth in range(1, DEPTH + 1):
            if depth == 1:  # each different word is looked up once
                node, found = (of_word[token] for of_word in _find(nodes[0], word))
            else:
                node, found = _find(nodes[0], runs[depth - 1])
            rows = np.flatnonzero(found[:-1] & (place[1:] >= depth)) + 1
            p[rows] *= nodes[1][node[rows - 1]]
            after, seen = _find(successors[0], runs[depth][rows])
            p[rows[seen]] = successors[1][after[seen]]
        starts = np.cumsum(length) - length
        return pa.table({
            "doc_id": batch.column("doc_id")[row].values, "n_tokens": length,
            "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((own + 1) / base), starts),
            "score": np.add.reduceat(np.log10(p), starts)})

    return score


def scored(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of
    ``docs``; the rows where ``training`` is true teach the model.

    base_score is the log10 probability under the root alone, score under the
    whole tree. Null and empty texts consist of the end token. Repeated rows are
    counted and scored one by one. Without training rows every word is unknown."""
    blocks = kept(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(
        _blocks, BLOCKS), "text-blocks", large_rows=True)
    words = blocks.select(F.explode(F.arrays_zip("word", "n")).alias("w")).select("w.word", "w.n")
    counts = kept(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    tree = kept(grown(blocks, counts, total, different), "tree")
    model = counts.select(F.col("word").alias("gram"), "total").unionByName(tree, allowMissingColumns=True).groupBy("gram").agg(
        *(F.max(c).alias(c) for c in ("total", "others", "p")))
    known = _wanted(blocks, tree).join(model, "gram")
    return blocks.select("portion", "doc_id", "length", "token", "word").groupBy("portion").cogroup(known.groupBy("of")).applyInArrow(
        _scores(total + different + 1), "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; six sevenths of them teach the model."""
    docs = documents(spark, tables_dir)
    out = scored(docs, F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), FOLDS))
    return out.select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
