"""Jobs on the tables of a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm import centroids, chat, chunks, decontaminate, exact, infill, language, packing, quality, records, simhash, vectors
from geoloom.session import work_path

SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, for holding rows out of training."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    parts = packing.pieces(docs, tokenizer("word_bpe_49k.json"), end_id=1, spaces="dropped", capacity=SEQUENCE_TOKENS)
    return packing.pack(parts, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    cleaned = chunks.remove_repeats(table(spark, data_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "text", "n_removed_words")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them by id is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding, within labels."""
    found = vectors.near_duplicates(table(spark, data_dir, "embeddings"), least=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def training_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training and sum up what reads back from the text."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    chats = chat.parsed(chat.formatted(chat.messages(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescaped(s["text"])), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of them by id is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    labelled = docs.select("doc_id", "text", "n_chars").join(labels, "doc_id")
    rated = quality.rate(docs.select("doc_id", "text", "n_chars", held_out.alias("held_out")), quality.train(labelled))
    return rated.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as binary records and sum up what reads back from the files."""
    path = work_path(spark, "llm", "records")
    records.write(table(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=0, spaces="leading")
    return records.read(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with squared distances and each final centroid's digest."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("id")), 256)
    assigned, ends = centroids.clusters(table(spark, data_dir, "embeddings"), k=8, rounds=10, start_order=start, dims=64)
    ends = ends.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, and which of them stays."""
    found = exact.duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, summed up with the original rebuilt from it."""
    return infill.fill_in_middle(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"),
    )
