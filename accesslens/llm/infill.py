"""Fill-in-the-middle examples: texts cut in three and put in another order.

A model learns to insert text when it sees the middle of a document last. Most
documents become ``<P>prefix<S>suffix<M>middle`` (form ``psm``), some
``<S>suffix<P>prefix<M>middle`` (``spm``), and the rest stay as they are
(``plain``). Cuts and forms follow from a hash of the document's id and a seed, so
every run makes the same examples.

The cutting is a chain of Arrow functions over a batch of texts: each text becomes
a list of characters, the lists are flattened with the number of their text, each
character's ordinal gives its role, and the characters of one role are gathered
into lists again and joined. Nothing is shuffled. Long texts pass through the
chain a part at a time, so memory depends on ``words.CHUNK_BYTES``.

A null text counts as empty, a null id as an empty one; equal rows give equal
examples, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def characters(texts: W.Texts) -> pa.ListArray:
    """Each text as the list of its characters (code points)."""
    starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    ends = np.append(starts, len(texts.data)).astype(np.int32)
    single = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(texts.data)))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, texts.offsets).astype(np.int32)), single)


def pieces(texts: W.Texts, first: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before the characters numbered
    ``low`` and ``high``. ``first`` is the number of each text's first character."""
    lists = characters(texts)
    text, character = pc.list_parent_indices(lists), pc.list_flatten(lists)
    begin = pa.array(first - lists.offsets.to_numpy()[:-1])
    ordinal = pc.add(pa.array(np.arange(len(character))), begin.take(text))
    after_low = pc.greater_equal(ordinal, pa.array(low).take(text))
    after_high = pc.greater_equal(ordinal, pa.array(high).take(text))
    joined = []
    for role in (pc.invert(after_low), pc.and_not(after_low, after_high), after_high):
        sizes = np.bincount(text.filter(role).to_numpy(), minlength=len(texts))
        offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        joined.append(pc.binary_join(pa.ListArray.from_arrays(offsets, character.filter(role)), ""))
    return joined


def _long_pieces(texts: W.Texts, low: int, high: int) -> list[pa.Array]:
    """``pieces`` of a single long text, made from parts of bounded size."""
    parts, start, first = [], 0, 0
    while start < len(texts.data):
        end = min(start + W.CHUNK_BYTES, len(texts.data))
        while end < len(texts.data) and texts.data[end] & 0xC0 == 0x80:
            end += 1
        part = W.Texts(texts.data[start:end], np.array([0, end - start]))
        parts.append(pieces(part, np.array([first]), np.array([low]), np.array([high])))
        first += int(np.count_nonzero((part.data & 0xC0) != 0x80))
        start = end
    return [pc.binary_join(pa.array([[p[role][0].as_py() for p in parts]], pa.list_(pa.string())), "") for role in range(3)]


def _arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            own = batch.slice(rows.start, rows.stop - rows.start)
            low, high = (own.column(c).to_numpy() for c in ("low", "high"))
            if len(texts.data) > W.CHUNK_BYTES:
                prefix, middle, suffix = _long_pieces(texts, low[0], high[0])
            else:
                prefix, middle, suffix = pieces(texts, np.zeros(len(texts), np.int64), low, high)
            form, kind = own.column("form"), prefix.type
            mark = {m: pa.scalar(m, kind) for m in (PREFIX, SUFFIX, MIDDLE, "")}
            psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
            spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
            output = pc.case_when(pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")), psm, spm, own.column("text").cast(kind))
            plain = pc.equal(form, "plain")
            nothing = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("n"), form, pc.if_else(plain, nothing, own.column("low")),
                 pc.if_else(plain, nothing, pc.subtract(own.column("high"), own.column("low"))), output.cast(pa.string())],
                names=[c.split()[0] for c in SCHEMA.split(", ")])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One example per document: doc_id, characters ``n``, form, sizes of prefix and
    middle (null if plain) and the example as ``output``.

    ``plain_percent`` of the documents stay plain, and all that are empty or hold one
    of the marks; of the others, ``spm_percent`` start with their suffix."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    cuts = [h % (F.col("n") + 1) for h in drawn[:2]]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("n") == 0) | marked | (drawn[2] % 100 >= 100 - plain_percent), "plain").when(drawn[3] % 100 < spm_percent, "spm")
    planned = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.length(text).cast("long").alias("n"), digest.alias("digest"))
    return planned.select("doc_id", "text", "n", form.otherwise("psm").alias("form"), F.least(*cuts).alias("low"),
                          F.greatest(*cuts).alias("high")).mapInArrow(_arranged, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The document's text, from an example and its form."""
    part = F.split(output, "<[PSM]>", -1)
    psm, spm = F.concat(part[1], part[3], part[2]), F.concat(part[2], part[3], part[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the example made from every document, and of the text restored from it."""
    return fill_in_middle(documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
