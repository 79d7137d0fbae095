"""Documents that models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 4) -> Column:
    """True for about one document in ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, per_label: int, by: str = "doc_id") -> DataFrame:
    """At most ``per_label`` rows for each value of ``label``, the same ones in every
    run: those whose id hashes lowest. Each task sends no more than that many on."""
    turn = Window.partitionBy(label).orderBy(F.xxhash64(by), by)
    return docs.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_label).drop("turn")
