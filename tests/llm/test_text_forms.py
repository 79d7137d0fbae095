"""Infill examples, token counts and ranked search against plain Python."""

import collections
import hashlib
import math
import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import infill, ranked_search, token_counts
from accesslens.llm.tables import vocabulary_file
from tests.llm.conftest import passage

VOCABULARY = "word_bpe_49k.json"
LONG = (passage(0, 600) + " é漢\U0001F600\n") * 280  # longer than what is worked on at a time


def example(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_examples(spark, odd_docs, no_docs):
    marked = spark.createDataFrame([(i, "é漢 <P>" + passage(i, 9) if i % 9 == 0 else passage(i, 40) + " é漢\U0001F600") for i in range(100, 200)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionAll(marked).unionAll(spark.createDataFrame([(201, LONG)], marked.schema))
    texts = collections.Counter((r.doc_id, r.text or "") for r in docs.collect())
    rows = infill.fill_in_middle(docs).withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    assert collections.Counter((r.doc_id, r.again) for r in rows) == texts
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == example(r.doc_id, r.again)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(no_docs).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_every_prefix_has_its_exact_count(tokenizer):
    texts = ["", " \n", "Don't we've 'season x''s they'll 're' 's's", "été É 漢字 12 345 ½ x1y", "!!!??? -- ''' 　a\xa0b\x1cq\x85z",
             "ΟΔΟΣ İstanbul ǅ", "a" * 95 + "b", passage(5, 60).upper()]
    values, offsets = token_counts.PrefixCounter(vocabulary_file(VOCABULARY)).counts(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert values[a:b].tolist() == [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_token_counts_of_documents(spark, odd_docs, no_docs, tokenizer):
    odd = ["<|endoftext|>x<|startoftext|>", "été 한", "1" * 3000]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(odd, 500)), "doc_id long, text string"))
    counted = token_counts.token_prefixes(docs, vocabulary_file(VOCABULARY)).withColumn("size", F.size("prefix_tokens")).withColumn(
        "all", token_counts.tokens_within(F.col("prefix_tokens"), F.col("size"))).withColumn("fits", token_counts.longest_prefix(F.col("prefix_tokens"), 50))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = counted.collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r.doc_id]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.size, r["all"]) == (len(text.encode()), len(text), n)
        assert len(tokenizer.encode(text[:r.fits], add_special_tokens=False).ids) <= 50
        assert (r.fits == len(text)) == (n <= 50)
    assert token_counts.token_prefixes(no_docs, vocabulary_file(VOCABULARY)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    counts = [(i, collections.Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) & set(c))
            scores += [(-score, math.inf if i is None else i)] if score else []
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if i == math.inf else i, -score


@pytest.mark.parametrize("block_terms, k", [(1 << 21, 10), (3000, 3)])
def test_ranked_search(spark, odd_docs, no_docs, block_terms, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    copies = [(i, passage(i % 7 * 50, 60 + i % 5) if i % 3 else "Copied text, one of many: " + passage(9, 5)) for i in range(1000, 1400)] + [(2000, LONG)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(copies, "doc_id long, text string"))
    items = [(1, passage(3, 20)), (2, "copied é TEXT"), (3, None), (4, "... !"), (5, "missing"), (6, passage(0, 500)), (7, "x" * 5000)]
    totals = ranked_search.corpus_totals(docs)
    index = ranked_search.term_index(docs.coalesce(2), totals)
    found = ranked_search.best_matches(index, spark.createDataFrame(items, "item_id long, text string"), totals[0], k)
    expected = list(ranked([(r.doc_id, r.text) for r in docs.collect()], items, k))
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == sorted(expected)


def test_search_of_nothing(spark, no_docs):
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    index = ranked_search.term_index(no_docs, ranked_search.corpus_totals(no_docs))
    assert ranked_search.best_matches(index, items, 0).count() == 0
    assert ranked_search.best_matches(index, items.limit(0), 0).count() == 0
