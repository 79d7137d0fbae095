"""Joins between documents and between vectors against comparisons of all pairs."""

import itertools
import math
import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from accesslens.llm import near_duplicates, neighbours, quality, tables
from accesslens.llm.components import components
from tests.llm.conftest import passage


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    for _ in nodes:
        before = dict(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_near_duplicates_equal_all_pairs(spark):
    draw, rows = random.Random(3), []
    boilerplate = passage(500, 40)
    for base in range(30):
        words = passage(base * 13, draw.randint(3, 150)).split()
        for _ in range(draw.randint(1, 8)):
            copy = [draw.choice(words) if draw.random() < 0.03 else w for w in words]
            rows.append((len(rows), " ".join(copy) + (f" {boilerplate}" if draw.random() < 0.5 else "")))
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(sets, linked)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_compared_pairs_grow_in_proportion_to_a_group(spark, monkeypatch):
    compared, linked_pairs = [], near_duplicates.linked_pairs
    monkeypatch.setattr(near_duplicates, "linked_pairs", lambda docs, nodes, pairs: compared.append(pairs.count()) or linked_pairs(docs, nodes, pairs))

    def pairs_of(n):
        # changed copies of one text, most of which differ too much to link with each other
        draw, words = random.Random(n), passage(0, 100).split()
        rows = [(i, " ".join(f"own{i}x{k}" if draw.random() < 0.03 else w for k, w in enumerate(words))) for i in range(n)]
        compared.clear()
        near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).count()
        return sum(compared)

    assert pairs_of(600) < 3 * pairs_of(300)


def test_sets_are_paired_only_where_they_may_meet_first(spark):
    # forty sets of 80 and forty of 100 shingles, made up: they share six, but none of their first fifteen
    met = spark.range(80).selectExpr("id AS node", "id AS component", "IF(id % 2 = 0, 80, 100) AS size", "explode(sequence(15, 20)) AS position").selectExpr(
        "*", "position AS shingle", "position AS before", "1 AS weight")
    assert near_duplicates._remaining_pairs(met).count() == 0
    from_the_start = met.withColumn("position", F.col("position") - 15)
    assert near_duplicates._remaining_pairs(from_the_start).count() == 80 * 79 // 2


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[0] == 0 and groups[1] == 1 and groups[2] == 2 and groups[None] is None
    assert groups[4] == groups[5] == groups[6] == 4
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_texts_of_keeps_every_wanted_text(spark):
    docs = spark.range(3000).selectExpr("xxhash64(id % 1500) AS text_key", "concat('text ', id % 1500) AS text")
    keys = docs.where("text LIKE '%7'").select("text_key").distinct()
    found = near_duplicates.texts_of(docs, keys)
    assert {r.text for r in found.collect()} == {f"text {i}" for i in range(7, 1500, 10)}
    assert near_duplicates.texts_of(docs, keys.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in [*range(50, 60), 100]}


def test_neighbours_of_few_vectors_are_exact(spark):
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(80)]
    vectors += [vectors[0]] * 9 + [[2 * x for x in vectors[1]]]  # repeated and parallel
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] + [1.0] * 7]
    rows = list(enumerate(vectors + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 10 = 0")).collect()

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    for q in range(0, len(vectors), 10):
        best = sorted((-round(cosine(vectors[q], v), 12), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [i for _, i in best]
    assert {r.query_id for r in found} == set(range(0, len(vectors), 10))
    assert neighbours.nearest(df.where("vec_id < 0"), df).count() == 0


def test_outliers_have_all_their_neighbours(spark):
    # seven tight clusters, and two vectors far from them that form a leaf of their own
    draw = random.Random(1)
    centres = [i % 7 for i in range(420)] + [7, 7]
    rows = [(i, [float(c == k) + draw.gauss(0, 0.01) for k in range(8)]) for i, c in enumerate(centres)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id >= 415")).collect()
    assert {q: sum(r.query_id == q for r in found) for q in range(415, 422)} == dict.fromkeys(range(415, 422), 5)


def test_pipeline_stages_keep_columns(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # 9 repeats itself; 4 is there twice, and one clean text has no id
    assert sorted(str(r.doc_id) for r in packed) == ["10", "4", "7", "None"]


def test_rows_that_share_an_id_are_judged_apart(spark):
    rows = [(1, passage(0, 80)), (1, "bad"), (1, passage(0, 80)), (1, passage(300, 80)), (None, passage(150, 80)), (None, passage(0, 80))]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    good = quality.keep_good_documents(spark, docs, "")
    assert good.count() == 5
    left = near_duplicates.drop_near_duplicates(spark, good, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == sorted(
        [("1", passage(0, 80)), ("1", passage(300, 80)), ("None", passage(150, 80))])


def test_large_rows_are_written_few_at_a_time(spark):
    text = F.expr("array_join(transform(sequence(1, 60000), i -> hex(xxhash64(i, id))), '')")
    again = tables.kept(spark.range(0, 60, 1, 1).select("id", text.alias("text")), "large", large_rows=True)
    file, = again.inputFiles()
    found = pq.read_metadata(urlparse(file).path)
    assert found.num_row_groups > 1
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 32 << 20
    assert again.where(F.col("text") == text).count() == 60
