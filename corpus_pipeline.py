"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and the folder of the
tables. All but the last return documents with the same columns. `run` writes every stage as
Parquet and reads it again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import language, packing, private_data, repeats, simhash
from marketlake.llm.queries import END_OF_PACKED_DOCUMENT, read, tokenizer_file
from marketlake.llm.storage import stage

CAPACITY = 4096
#: Documents that Spark hands to a Python worker at a time; long texts would make Spark's usual number heavy.
ROWS_AT_ONCE = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs` from `changed`, with the length of the changed text."""
    kind = docs.schema["n_chars"].dataType
    return changed.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (without a text or a letter) and label those without a label."""
    _small_batches(spark)
    found = language.identify(docs, language.train(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_batches(spark)
    return simhash.keep_one(docs, shingle=3, distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    _small_batches(spark)
    return _with_text(docs, repeats.remove_repeats(docs, window=50))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = private_data.find_private_data(docs)
    return _with_text(docs, found.withColumn("text", private_data.masked(F.col("text"), F.col("spans"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    _small_batches(spark)
    packed = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_OF_PACKED_DOCUMENT, CAPACITY, room=1 << 22)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("PII", mask_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "pipeline")
    return docs
