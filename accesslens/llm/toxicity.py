"""Toxic spans tagged by a linear-chain conditional random field.

Training labels documents, not words, so words are labelled first. In one half of
the labelled sample every word form and every word beginning is counted in toxic
and in clean documents; how much more often it occurs in toxic ones gives each
token a level of evidence. The words of a passage
that toxic documents copy from each other are not telling; they are recognised by
always following the same word. In the other half, tokens with evidence inside toxic
documents are labelled toxic and all others clean. Beginnings matter for
languages that inflect: a stem can be telling although each of its forms is rare.

The field has a weight per level and one for toxic neighbours. Both come from
pseudo-likelihood, a logistic regression of each label on its level and its
neighbours' labels, which needs only counts. Scoring runs forward and backward
over each whole document. Most tokens have no evidence; a run of them is one power
of the same transition matrix, so the passes visit only the others. The largest
and the summed marginal of a document give its score by a logistic curve fitted on
the second half of the sample.

Training reads at most ``SAMPLE`` documents per label; the model is a word list
bounded by that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.splits import held_out, labelled_sample
from accesslens.llm.tables import documents, kept
from accesslens.sources.tables import read_table

SAMPLE = 20_000
THRESHOLD = 0.3
#: Lengths in bytes of the word beginnings that count besides whole words.
BEGINNINGS = (3, 4, 5, 6, 8)
#: A feature needs this many toxic documents and preceding words, and more of both
#: than chance gives to any of the features.
MIN_DOCS = 3
#: Log odds of toxic against clean documents at which each level begins.
LEVELS = (2.0, 3.0, 4.0, 5.0)
_TABLE_BITS = 20


@dataclass
class Tokens:
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    features: np.ndarray  # one row per token: the whole word, then its beginnings; 0 for none


def tokens(texts: W.Texts) -> Tokens:
    """Runs of letters with their feature hashes; A-Z is folded."""
    start, end, doc = W.ranges(W.LETTER[texts.data], texts.offsets)
    hashes = W.ByteHashes(W.LOWER[texts.data])
    whole = hashes.of(start, end)
    parts = [whole]
    for n in BEGINNINGS:
        # marked with its length, so that a beginning differs from the same whole word
        parts.append(np.where(end - start > n, W.mixed(hashes.of(start, np.minimum(start + n, end)) + np.uint64(n)), np.uint64(0)))
    return Tokens(start, end, doc, np.stack(parts, axis=1))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            toxic = batch.column("toxic")[rows].to_numpy() == 1
            t = tokens(texts)
            feature, doc = t.features.ravel(), np.repeat(t.doc, t.features.shape[1])
            order = np.lexsort((doc, feature))
            feature, doc = feature[order], doc[order]
            new = np.ones(len(feature), bool)
            new[1:] = (feature[1:] != feature[:-1]) | (doc[1:] != doc[:-1])
            new &= feature != 0
            found, at = np.unique(feature[new], return_inverse=True)
            hit = toxic[doc[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(at[hit], minlength=len(found))),
                 pa.array(np.bincount(at[~hit], minlength=len(found)))], names=["feature", "toxic", "clean"])


class Evidence:
    """Levels of features: 1 to 4 for listed ones, 0 for all others."""

    def __init__(self, features: np.ndarray, levels: np.ndarray):
        order = np.argsort(features)
        self.features, self.levels = features[order], levels[order]
        # most tokens have no listed feature; a table of hash beginnings says so at once
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[(features >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def found(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Tokens with a listed feature, and the place of that feature in the list."""
        token, column = np.nonzero(self.table[(t.features >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        if not len(token):
            return token, token
        feature = t.features[token, column]
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        listed = self.features[at] == feature
        return token[listed], at[listed]

    def of(self, t: Tokens) -> np.ndarray:
        """The highest level among each token's features."""
        out = np.zeros(len(t.doc), np.int8)
        token, at = self.found(t)
        np.maximum.at(out, token, self.levels[at].astype(np.int8))
        return out


def _chain(t: Tokens, levels: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with evidence, how many tokens lie before each (from the previous one
    or the start of the document), and the first of them in each document."""
    some = np.flatnonzero(levels)
    doc = t.doc[some]
    first_token = np.searchsorted(t.doc, np.arange(n))
    bounds = np.searchsorted(doc, np.arange(n + 1))
    gap = np.diff(some, prepend=0) - 1
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    gap[starts] = some[starts] - first_token[doc[starts]]
    return some, gap, bounds


@dataclass
class Field:
    """Weights of the chain: of each level, and of a toxic token next to another."""

    level: np.ndarray
    neighbour: float

    def __post_init__(self):
        # states clean and toxic; a step between two tokens, then the token's own weight
        self.step = np.array([[1.0, 1.0], [1.0, np.exp(self.neighbour)]])
        plain = self.step * np.exp([0.0, self.level[0]])
        powers = [np.eye(2)]
        for _ in range(255):  # beyond this length a further step no longer changes the direction
            powers.append(powers[-1] @ plain / np.abs(powers[-1] @ plain).max())
        self.plain = np.array(powers)

    def marginals(self, levels: list[int], gaps: list[int]) -> list[float]:
        """Probability that each token with evidence is toxic, given the whole
        document. The tokens after the last one hardly bear on it and count as one."""
        weight = np.exp(self.level)
        moves = [self.plain[min(g, 255)] @ self.step for g in gaps]
        (a, b), (c, d) = self.plain[1]
        forward, x, y = [], 1.0, 0.0
        for level, m in zip(levels, moves, strict=True):
            x, y = x * m[0, 0] + y * m[1, 0], (x * m[0, 1] + y * m[1, 1]) * weight[level]
            x, y = x / (x + y), y / (x + y)
            forward.append((x, y))
        out, x, y = [], a + b, c + d
        for level, m, (p, q) in zip(reversed(levels), reversed(moves), reversed(forward), strict=True):
            out.append(q * y / (p * x + q * y))
            y *= weight[level]
            x, y = m[0, 0] * x + m[0, 1] * y, m[1, 0] * x + m[1, 1] * y
            x, y = x / (x + y), y / (x + y)
        return out[::-1]


def logistic(x: np.ndarray, hits: np.ndarray, misses: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression over counted cases, by Newton's method."""
    w, total = np.zeros(x.shape[1]), hits + misses
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (hits - total * p) - ridge * w
        curve = (x * (total * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w += np.clip(move, -3, 3)
        if np.abs(move).max() < 1e-8:
            break
    return w


def _fit_field(cases: np.ndarray) -> Field:
    """``cases[level, toxic neighbours, label]`` counts tokens."""
    levels, neighbours = np.indices(cases.shape[:2]).reshape(2, -1)
    x = np.column_stack([np.eye(cases.shape[0])[levels], neighbours])
    w = logistic(x, cases[:, :, 1].ravel(), cases[:, :, 0].ravel())
    return Field(w[:-1], float(w[-1]))


@dataclass
class Model:
    evidence: Evidence
    field: Field
    curve: np.ndarray


def _summary(marginals: list[float]) -> list[float]:
    return [1.0, max(marginals, default=0.0), float(np.log1p(sum(marginals)))]


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from the rows of ``labels`` (doc_id, toxic) whose texts ``docs`` has."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # bounded by the sample size
    sample = kept(docs.select("doc_id", "text").join(F.broadcast(labelled_sample(known, "toxic", SAMPLE)), "doc_id").withColumn(
        "copy", F.xxhash64("text")).dropDuplicates(["copy"]).select(
            "text", F.col("toxic").cast("int"), F.pmod("copy", F.lit(2)).alias("half")), "toxicity-sample")
    first, second = (sample.where(F.col("half") == h).select("text", "toxic") for h in (0, 1))

    sizes = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
    ratio = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)

    def odds(toxic: str) -> Column:
        return F.log((F.col(toxic) + 0.5) / (F.col("clean") + 0.5) * ratio)

    def surprise(toxic: str) -> Column:
        """Chance gives a feature so many toxic documents, among all that have it, with
        a probability of at most exp(-surprise) (Chernoff's bound)."""
        share, n = 1 / (1 + ratio), F.col(toxic) + F.col("clean")
        return F.col(toxic) * F.log(F.col(toxic) / n / share) + F.when(
            F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))).otherwise(0.0)

    counted = kept(first.mapInArrow(_count_features, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= MIN_DOCS), "toxicity-features")
    beyond_chance = math.log(max(counted.count(), 1))  # less than one of them is expected there by chance
    counted = counted.where((odds("toxic") >= LEVELS[0]) & (surprise("toxic") >= beyond_chance))
    features = counted.toArrow()["feature"].to_numpy().view(np.uint64)
    maybe = Evidence(features, np.ones(len(features), np.int8))

    def settings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in W.chunks(batch.column("text")):
                t = tokens(texts)
                token, at = maybe.found(t)
                before = np.where(token > 0, t.features[token - 1, 0], np.uint64(0))
                pairs = np.unique(np.column_stack([maybe.features[at], before]).view(np.int64), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["feature", "before"])

    varied = first.where("toxic = 1").mapInArrow(settings, "feature long, before long").distinct().groupBy("feature").agg(
        F.count(F.lit(1)).alias("settings"))
    listed = counted.join(varied, "feature").where(
        (F.col("settings") >= MIN_DOCS) & (surprise("settings") >= beyond_chance)).select(
        "feature", odds("settings").alias("odds")).where(F.col("odds") >= LEVELS[0]).toArrow()
    evidence = Evidence(listed["feature"].to_numpy().view(np.uint64), np.searchsorted(LEVELS, listed["odds"].to_numpy(), "right"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in W.chunks(batch.column("text")):
                toxic = batch.column("toxic")[rows].to_numpy()
                t = tokens(texts)
                levels = evidence.of(t)
                labels = np.pad((levels > 0) & (toxic[t.doc] == 1), 1).astype(np.int64)
                edge = np.pad(t.doc, 1, constant_values=-1)
                beside = labels[:-2] * (edge[:-2] == t.doc) + labels[2:] * (edge[2:] == t.doc)
                cases = np.bincount((levels * 3 + beside) * 2 + labels[1:-1], minlength=(len(LEVELS) + 1) * 6)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cases))), pa.array(cases)], names=["case", "n"])

    cases = np.zeros((len(LEVELS) + 1) * 6)
    for r in second.mapInArrow(label, "case long, n long").groupBy("case").agg(F.sum("n").alias("n")).collect():
        cases[r["case"]] = r["n"]
    field = _fit_field(cases.reshape(-1, 3, 2))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in W.chunks(batch.column("text")):
                found = [_summary(m) for _, _, m in _tagged(texts, evidence, field)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic")[rows], pa.array([x[1] for x in found]), pa.array([x[2] for x in found])],
                    names=["toxic", "largest", "total"])

    # three numbers for each document of the bounded sample
    fitted = second.mapInArrow(summarise, "toxic int, largest double, total double").toArrow()
    x = np.column_stack([np.ones(len(fitted)), fitted["largest"].to_numpy(), fitted["total"].to_numpy()])
    y = fitted["toxic"].to_numpy().astype(float)
    return Model(evidence, field, logistic(x, y, 1 - y))


def _tagged(texts: W.Texts, evidence: Evidence, field: Field) -> Iterator[tuple[np.ndarray, np.ndarray, list[float]]]:
    """For each document: start and end of its tokens with evidence, and marginals."""
    t = tokens(texts)
    levels = evidence.of(t)
    some, gap, bounds = _chain(t, levels, len(texts))
    levels, gap = levels[some].tolist(), gap.tolist()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = some[a:b]
        yield t.start[own], t.end[own], field.marginals(levels[a:b], gap[a:b]) if b > a else []


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and the toxic ``spans`` of every row of ``docs``.

    Spans are tokens that are toxic rather than not; their offsets count code
    points, the end is exclusive. Null and empty texts get the score of a text
    without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, texts in W.chunks(batch.column("text")):
                points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                x, spans = [], []
                for i, (start, end, marginals) in enumerate(_tagged(texts, model.evidence, model.field)):
                    x.append(_summary(marginals))
                    first = points[texts.offsets[i]]
                    spans.append([{"start": int(points[s] - first), "end": int(points[e] - first), "probability": m}
                                  for s, e, m in zip(start, end, marginals, strict=True) if m >= 0.5])
                scores = 1 / (1 + np.exp(-np.array(x) @ model.curve))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(scores), pa.array(spans, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))],
                    names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document. Held-out documents teach the model nothing."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    found = scored(docs, trained(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
