"""From raw documents to packed training sequences.

Each stage receives the documents that the one before kept, as a Parquet table. All
but the last return the columns of ``documents``:

* ``quality_rules`` drops documents that fail the rules or come from failing hosts;
* ``near_duplicates`` keeps one document of each group of near copies;
* ``secrets`` blanks out credentials in the texts;
* ``mixing`` orders the documents so that every stretch holds all sources in their shares;
* ``packing`` cuts and packs them, in that order, into sequences of permitted lengths.

    spark-submit --py-files accesslens.zip corpus_pipeline.py TABLES_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.mixing import mix_documents
from accesslens.llm.near_duplicates import drop_near_duplicates
from accesslens.llm.packing import pack_documents
from accesslens.llm.quality import keep_good_documents
from accesslens.llm.secrets import redact_secrets
from accesslens.llm.tables import documents, kept

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``, after all stages."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
    session.stop()
