"""Input tables and scratch tables of the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table


#: Column that ``numbered`` adds.
ROW = "_row"

#: Writer settings for rows of megabytes. Parquet looks at the size of what it holds only after
#: a hundred rows; with these it does so after each, and closes a row group of a few rows. So
#: neither the writer nor a reader ever holds more than these few, however many a task has.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1",
              "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id bigint, text string, lang string, source string, n_chars bigint."""
    return read_table(spark, tables_dir, "documents")


def scratch_root(spark: SparkSession) -> str:
    """This application's folder below the shared checkpoint folder, or below the
    warehouse where no checkpoint folder is set. It may be removed once the
    application has ended."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{shared or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{spark.sparkContext.applicationId}"


def kept(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once as a table in the shared scratch folder and read back:
    later steps neither compute it again nor depend on the executors that did.
    ``large_rows`` is for tables whose rows hold megabytes each."""
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a different number in each row, also where rows or ids repeat. It is
    written once, so that the numbers stay the same however often it is read."""
    return kept(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def vocabulary_file(name: str) -> str:
    """Content of a tokenizer file, by absolute path or by name in the folder that the
    environment variable TOKENIZER_DIR gives. Tasks receive the content, not the path."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), encoding="utf-8") as file:
        return file.read()
