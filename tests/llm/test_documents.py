"""Per-document operators against plain Python, and rows that are easily forgotten."""

import collections
import hashlib
import re
import zlib

import pytest

from accesslens.llm import language, mixing, packing, quality, secrets, sharding, suffix_tree, toxicity
from accesslens.llm.splits import held_out
from pyspark.sql import functions as F
from tests.llm.conftest import passage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    triples = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)


def test_quality_measures(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = quality.judged(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert tuple(r[m] for m in quality.MEASURES) == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judged(no_docs).count() == 0


def test_failing_host_takes_its_documents_along(spark):
    rows = [(i, passage(i, 60) if i % 50 == 0 else "bad", "spam" if i < 500 else "fine") for i in range(500)]
    rows += [(i, passage(i, 60), "fine") for i in range(500, 1000)] + [(1000, "bad", "tiny")]
    kept = {r.doc_id for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(500, 1000))


SECRET = "".join(f"{i:x}" for i in range(16)) * 2  # made up for the test


@pytest.mark.parametrize("text, kinds", [
    (f'é password = "{SECRET}" x', ["assign:2:46", "hex:14:46"]),
    ("token: abc token=abcdef", ["assign:11:23"]),
    ("secret=token:abcdefgh", []),
    ("AKIA" + "Z" * 16 + " AKIASHORT", ["access:0:20"]),
    ("a" * 23, []),
])
def test_secret_spans(spark, text, kinds):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.findings(docs, secrets.scan_new(docs)).select(secrets.listed(F.col("spans")).alias("s")).first().s
    assert found == ",".join(kinds)


def test_known_blobs_are_not_scanned_again(spark, odd_docs, no_docs):
    ledger = secrets.scan_new(odd_docs)
    assert ledger.count() == len({r.text or "" for r in odd_docs.collect()})
    assert secrets.scan_new(odd_docs, ledger).count() == 0
    assert secrets.scan_new(odd_docs, ledger, "2").count() == ledger.count()
    assert secrets.findings(odd_docs, ledger).count() == odd_docs.count()
    assert secrets.scan_new(no_docs).count() == 0


def test_redaction_leaves_the_rest(spark, odd_docs):
    docs = spark.createDataFrame([(1, f"a token={SECRET} b AKIA{'Z' * 16}"), (2, None)], "doc_id long, text string")
    assert [r.text for r in secrets.redact_secrets(spark, docs, "").orderBy("doc_id").collect()] == ["a [secret] b [secret]", None]
    assert sorted(map(str, secrets.redact_secrets(spark, odd_docs, "").collect())) == sorted(map(str, odd_docs.collect()))


def test_schedule_stays_within_a_block_of_the_weights():
    weights, blocks = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, {"a": 900, "b": 700, "c": 70, "d": 500}
    rows = mixing.schedule(blocks, weights)
    slots = {}
    for source, n in blocks.items():
        phases = [r for r in rows if r[0] == source]
        for block in range(n):
            _, first_block, first_slot, period, own = [p for p in phases if p[1] <= block][-1]
            turn = block - first_block
            slots[first_slot + turn // len(own) * period + own[turn % len(own)]] = source
    assert sorted(slots) == list(range(sum(blocks.values())))
    given = collections.Counter()
    for t in range(400):  # all sources last that long
        given[slots[t]] += 1
        assert all(abs(given[s] - w * (t + 1)) < 1 for s, w in weights.items())


def test_mixing_keeps_every_row(spark, odd_docs, no_docs):
    rows = mixing.placed(odd_docs, block_bytes=1000).collect()
    assert sorted(str(r.row) for r in rows) == sorted(map(str, odd_docs.collect()))
    assert len({r.place for r in rows}) == len(rows)
    assert mixing.mix_documents(spark, odd_docs, "").columns == odd_docs.columns
    assert mixing.placed(no_docs).count() == 0


def test_packing_round_trip(spark, odd_docs, no_docs):
    unique = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.packed(unique, capacities=(64, 256, 1024)).collect()
    texts, bins = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        texts[r.doc_id][r.piece] = r.text
        bins[r.bin].append(r)
    assert {i: "".join(t[k] for k in sorted(t)) for i, t in texts.items()} == {r.doc_id: r.text or "" for r in unique.collect()}
    for held in bins.values():
        used = sum(r.n_tokens for r in held)
        assert held[0].capacity == min(c for c in (64, 256, 1024) if c >= used)
        assert sorted(r.position for r in held) == list(range(len(held)))
    assert sum(r.n_tokens for r in rows) == sum(len(WORD.findall(r.text or "")) + 1 for r in unique.collect())
    assert packing.packed(no_docs).count() == 0


def test_language_by_spelling(spark, odd_docs, no_docs):
    # made-up languages: each has its own syllables
    syllables = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ein", "ung"]}
    rows = [(i, " ".join(s[(i + k) % 3] + s[(i * k) % 3] for k in range(40)), lang) for i in range(200) for lang, s in [list(syllables.items())[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, "123 !?", None), (901, None, "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identified(docs, docs.where(~held_out(F.col("doc_id")))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language.identified(odd_docs, no_docs).select("lang_pred").distinct().first()[0] == "und"
    assert language.identified(odd_docs, odd_docs).count() == odd_docs.count()
    assert language.identified(no_docs, docs).count() == 0


def test_toxic_words_are_found(spark, odd_docs, no_docs):
    # "grumbl" stands for an insult, inflected
    def text(i, toxic):
        return passage(i * 7, 30) + (f" grumbl{'abcdefgh'[i % 8]}{'xyz'[i % 3]} " if toxic else " ") + passage(i * 11, 30)

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained(docs.where("doc_id < 400"), docs)
    found = toxicity.scored(docs.where("doc_id >= 400").drop("toxic"), model).join(docs, "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    assert all(r.text[s.start:s.end].startswith("grumbl") for r in found for s in r.spans)
    assert toxicity.scored(odd_docs, model).count() == odd_docs.count()
    unlearned = toxicity.scored(odd_docs, toxicity.trained(no_docs, docs)).collect()
    assert all(0 <= r.score <= 1 for r in unlearned)


def test_toxic_words_of_few_documents_are_found(spark):
    # "grumbl" stands for a common insult, "zwockel" for one in 0.8 % of the toxic documents
    def text(i):
        return f"{passage(i * 7, 8)} {('zwockel' if i % 246 == 0 else 'grumbl') if i % 2 == 0 else ''} {passage(i * 11, 8)} n{i}"

    docs = spark.createDataFrame([(i, text(i), int(i % 2 == 0)) for i in range(9000)], "doc_id long, text string, toxic int")
    model = toxicity.trained(docs.where("doc_id < 8000"), docs)
    found = toxicity.scored(docs.where("doc_id >= 8000"), model).join(docs, "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np

    field = toxicity.Field(np.array([-3.0, 0.2, 1.0, 2.0, 3.0]), 0.7)
    levels = [0, 2, 0, 0, 4, 1, 0]
    total, toxic = 0.0, np.zeros(len(levels))
    for y in itertools.product((0, 1), repeat=len(levels)):
        weight = np.exp(sum(field.level[v] * s for v, s in zip(levels, y)) + 0.7 * sum(a * b for a, b in zip(y, y[1:])))
        total += weight
        toxic += weight * np.array(y)
    assert np.allclose(field.marginals([2, 4, 1], [1, 2, 0]), (toxic / total)[[1, 4, 5]])


def test_base_scores_and_gain(spark, odd_docs, no_docs):
    import math

    # "b" always follows "a", which the tree must learn
    rows = [(i, " ".join(["a b" if (i * k) % 3 else "c" for k in range(50)])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for some in (docs, odd_docs):
        training = ~held_out(F.col("doc_id"), 7)
        counts = collections.Counter()
        for r in some.where(training).collect():
            counts.update([w.lower() for w in WORD.findall(r.text or "")] + [""])
        n = sum(counts.values())
        expected = sorted(
            (len(w) + 1, sum(math.log10((counts[x] + 1) / (n + len(counts) + 1)) for x in [*w, ""]))
            for w in ([x.lower() for x in WORD.findall(r.text or "")] for r in some.collect()))
        found = suffix_tree.scored(some, training).collect()
        assert sorted((r.n_tokens, pytest.approx(r.base_score)) for r in found) == expected if some is docs else len(found) == len(expected)
        assert {r.train_tokens for r in found} == {n}
        if some is docs:
            assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)
    assert suffix_tree.scored(no_docs, F.lit(True)).count() == 0
    assert suffix_tree.scored(odd_docs, F.lit(False)).count() == odd_docs.count()


def test_rare_word_pairs_are_learned_from_a_large_corpus(spark):
    # "right" always follows "left", 30 times among 1.5 million words
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(passage(0, 500)).alias("text"))
    pairs = spark.range(-30, 0).select(F.col("id").alias("doc_id"), F.lit("left right").alias("text"))
    found = suffix_tree.scored(many.union(pairs), F.lit(True)).where("doc_id < 0").collect()
    assert len(found) == 30 and all(r.score > r.base_score + 4 for r in found)


def test_blocks_of_a_portion_ask_once_for_each_word(spark):
    blocks = spark.createDataFrame(
        [(0, [2], [0, 1], [5, 9]), (0, [3], [2, 0, 1], [5, 7, 9]), (1, [1], [0], [5])],
        "portion long, length array<int>, token array<int>, word array<long>").coalesce(1)
    tree = spark.createDataFrame([], "gram long, others double, p double")
    assert sorted(map(tuple, suffix_tree._wanted(blocks, tree).collect())) == [(0, 5), (0, 7), (0, 9), (1, 5)]


def test_contexts_end_at_the_start_of_a_text():
    import math

    import numpy as np
    import pyarrow as pa

    for hashes in ([], [7], [7, 7, 7], [2**64 - 1, 0, 7, 0, 2**63]):
        assert suffix_tree.distinct(np.array(hashes, np.uint64)).tolist() == sorted(set(hashes))
    pair = suffix_tree._joined(*np.array([[5], [7]], np.uint64)).view(np.int64)[0]
    known = pa.table({"gram": [5, 7, pair], "total": [9, 19, None], "others": [0.5, None, None], "p": [None, None, 0.25]})
    blocks = pa.table({"doc_id": [[1, 2, 3]], "length": pa.array([[2, 2, 2]], pa.list_(pa.int32())), "token": [[0, 1, 1, 2, 0, 2]], "word": [[5, 7, 9]]})
    found = suffix_tree._scores(100)(blocks, known).to_pydict()
    assert found["n_known"] == [2, 1, 1]
    assert found["score"] == pytest.approx([math.log10(p) for p in (0.1 * 0.25, 0.2 * 0.01, 0.1 * 0.5 * 0.01)])


def test_shards_are_even_and_keep_copies(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, f"text {i // 5}") for i in range(1003)], "doc_id long, text string")
    rows = sharding.sharded(docs).collect()
    slots = collections.defaultdict(list)
    places = collections.defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.doc_id // 5].add(r.shard)
        assert r.text_crc32 == zlib.crc32(f"text {r.doc_id // 5}".encode())
    assert len(slots) == 16 and {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) - 1 for p in places.values()) < 60  # at random nearly 700
    assert sharding.sharded(odd_docs).count() == odd_docs.count()
    assert sharding.sharded(no_docs).count() == 0
