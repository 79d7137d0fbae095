"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams of its letters, weighted by TF-IDF and
of length one. The training vectors of each language are clustered, so that a
language with several kinds of text gets a centroid for each. A text takes the
language of the centroid with the largest cosine, and counts as rejected when it
is farther from that centroid than nearly all of the texts that formed it.

Training reads at most ``SAMPLE`` texts per language. The driver holds the
centroids and document frequencies, whose size depends only on the number of
languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.splits import held_out, labelled_sample
from accesslens.llm.tables import documents, kept

SAMPLE = 1000
DIMENSIONS = 4096
CLUSTERS = 4
ROUNDS = 10
#: Share of a centroid's own texts that lie beyond its radius.
OUTLIERS = 0.01
UNKNOWN = "und"
_ROWS = 512


def trigram_counts(texts: W.Texts) -> Iterator[tuple[slice, np.ndarray]]:
    """Row ranges and their trigram counts, ``DIMENSIONS`` columns wide. Everything
    but letters counts as a space."""
    letters = np.where(W.LETTER[texts.data], W.LOWER[texts.data], 32).astype(np.uint32)
    gram = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) if len(letters) > 2 else letters[:0]
    column = (gram * np.uint32(2654435761)) >> np.uint32(32 - 12)
    blank = gram == 0x202020
    for first in range(0, len(texts), _ROWS):
        last = min(first + _ROWS, len(texts))
        offsets = texts.offsets[first:last + 1]
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        at = np.arange(offsets[0], max(min(offsets[-1], len(gram)), offsets[0]))
        doc = np.searchsorted(offsets, at, "right") - 1
        at, doc = at[inside := (at < ends[doc]) & ~blank[at]], doc[inside]
        cells = doc * DIMENSIONS + column[at]
        yield slice(first, last), np.bincount(cells, minlength=(last - first) * DIMENSIONS).reshape(-1, DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = counts.astype(np.float32) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            langs = batch.column("lang")[rows]
            for part, counts in trigram_counts(texts):
                blobs = [row.astype(np.float32).tobytes() for row in counts]
                yield pa.RecordBatch.from_arrays([langs[part], pa.array(blobs, pa.binary())], names=["lang", "counts"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, DIMENSIONS)


def _frequencies(group: pa.Table) -> pa.Table:
    seen = (_matrix(group["counts"]) > 0).sum(axis=0)
    return pa.table({"n": pa.array([len(group)], pa.int64()), "seen": pa.array([seen.tolist()], pa.list_(pa.int64()))})


def clustered(x: np.ndarray, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine k-means, and the cosine that all but a
    share ``OUTLIERS`` of each centroid's vectors reach. Starts from the mean's
    nearest vector and then takes the vector farthest from all chosen ones."""
    chosen = [int((x @ x.mean(axis=0)).argmax())]
    near = x @ x[chosen[0]]
    while len(chosen) < min(clusters, len(x)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, x @ x[chosen[-1]])
    centroids = x[chosen]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = np.stack([x[own == k].mean(axis=0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    cosine = x @ centroids.T
    own = cosine.argmax(axis=1)
    radius = [np.quantile(cosine[own == k, k], OUTLIERS) if (own == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(radius)


def trained(docs: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """IDF weights, and the language, vector and radius of each centroid, learned
    from ``text`` and ``lang`` of ``docs``."""
    sample = labelled_sample(docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang"), "lang", SAMPLE)
    # bounded by the sample size and the number of languages
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = kept(texts.select("lang", "text").mapInArrow(_count_batches, "lang string, counts binary"), "language-sample")
    seen = counts.groupBy("lang").applyInArrow(_frequencies, "n long, seen array<long>").collect()
    if not seen:
        return np.ones(DIMENSIONS, np.float32), [], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0)
    n = sum(r["n"] for r in seen)
    idf = np.log((n + 1) / (np.sum([r["seen"] for r in seen], axis=0) + 1)).astype(np.float32) + np.float32(0.1)

    def cluster(group: pa.Table) -> pa.Table:
        centroids, radius = clustered(vectors(_matrix(group["counts"]), idf))
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(centroids)),
                         "centroid": pa.array(centroids.astype(np.float32).tolist(), pa.list_(pa.float32())),
                         "radius": pa.array(radius, pa.float64())})

    rows = counts.groupBy("lang").applyInArrow(cluster, "lang string, centroid array<float>, radius double").orderBy("lang").collect()
    return idf, [r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32), np.array([r["radius"] for r in rows])


def identified(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every
    row of ``docs``, with centroids learned from ``training``.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts when there is nothing to learn from. Ties go to the first language by
    name. ``rejected`` marks texts far from every known language; they still carry
    the nearest one."""
    model = docs.sparkSession.sparkContext.broadcast(trained(training))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, langs, centroids, radius = model.value
        names = np.array([*langs, UNKNOWN], object)
        for batch in batches:
            for rows, texts in W.chunks(batch.column("text")):
                ids, lettered = batch.column("doc_id")[rows], batch.column("lettered")[rows].to_numpy(zero_copy_only=False)
                for part, counts in trigram_counts(texts):
                    known = lettered[part] & bool(langs)
                    cosine = vectors(counts, idf) @ centroids.T if langs else np.zeros((len(counts), 1))
                    best = cosine.argmax(axis=1)
                    score = np.where(known, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0.0)
                    far = score < radius[best] if langs else np.ones(len(best), bool)
                    yield pa.RecordBatch.from_arrays(
                        [ids[part], pa.array(names[np.where(known, best, len(langs))], pa.string()),
                         pa.array(score.astype(np.float64)), pa.array(far | ~known)],
                        names=["doc_id", "lang_pred", "score", "rejected"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document. Only documents that are not held
    out teach the model."""
    docs = documents(spark, tables_dir)
    found = identified(docs, docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
