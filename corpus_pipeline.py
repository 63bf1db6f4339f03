"""Turn a documents table into packed training sequences, stage by stage.

Each stage reads what the one before it wrote:

1. language: documents without any letter go;
2. near duplicates: one document of each SimHash group stays;
3. repeated passages: text that an earlier document has is cut out;
4. benchmark passages: documents that hold one go;
5. packing: what is left is tokenized and packed into sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import chunks, decontaminate, jobs, language, simhash
from geoloom.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter.

    The model, trained on the labelled documents, gives every other text a
    language, so random letters or hex dumps stay.  So does every text with a
    letter if no document is labelled.
    """
    rated = language.identify(docs, language.train(docs))
    return rated.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; texts without words form one group."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that a document with a smaller id has; documents that were nothing else go."""
    return chunks.drop_repeats(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none, an empty benchmark drops nothing."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the sequences; a null text is an end token alone."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
