"""Find benchmark passages inside documents, with DataFrame functions only.

An item's windows are its runs of ``size`` consecutive words (one shorter window
if the item has fewer).  Containment is exact, so each window has one necessary
prefix token: its word that is rarest in the corpus.  Only places where a document
has such a word are looked at; the word's place in the window and the document's
length bound where the window could lie, and the words there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm.work import text_key
from geoloom.session import stored

#: What separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows sent to every task at once; further ones take further passes.
BLOCK_WINDOWS = 200_000


def words(text: Column) -> Column:
    """Words of a text in their own case; null and wordless texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lowered(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def windows(items: DataFrame, size: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows (lower-cased words, space-joined) with the ids, as strings, of the items that hold them.

    Items without words have no window; an item without an id is named ``""``.
    """
    split = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(lowered(F.col(text_col))).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1))))
    cut = split.select("item", "w", starts.alias("at")).select("item", F.array_join(F.slice("w", F.col("at"), F.lit(size)), " ").alias("window"))
    return cut.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def placed_words(docs: DataFrame) -> DataFrame:
    """One row per word: its place from 0, the word, and the document's whole word array by reference."""
    # The outer form keeps the optimizer from splitting each text once more to skip empty arrays.
    return docs.select("id", "text_key", "w", F.posexplode_outer("w").alias("at", "word")).where(F.col("word").isNotNull())


def anchors(wins: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its word that is rarest in ``docs``, in full lower case, and that word's place."""
    wins = wins.withColumn("words", F.split("window", " "))
    vocabulary = wins.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    seen = docs.select(F.explode_outer("w").alias("word")).select(F.lower("word").alias("word"))
    counts = seen.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    each = wins.select("window", "items", F.size("words").alias("length"), F.posexplode("words").alias("anchor_at", "word")).withColumn("word", F.lower("word"))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("n"), F.col("word"), F.col("anchor_at"))
    found = each.join(counts, "word", "left").groupBy("window").agg(
        F.first("items").alias("items"), F.first("length").alias("length"), F.min(rarity).alias("rarest")
    )
    return found.select("window", "items", "length", F.col("rarest.word").alias("anchor"), F.col("rarest.anchor_at").alias("anchor_at"))


def occurrences(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Every place where a window occurs: id, text_key, start (word number from 0), length, items.

    ``docs`` has id, text_key and w (its words).  Windows go to all tasks in
    blocks of ``BLOCK_WINDOWS``, one pass over the documents for each, so what
    is broadcast has a fixed bound and no benchmark is too large.
    """
    wins = windows(items, size)
    spark, total = docs.sparkSession, wins.count()
    blocks = -(-total // BLOCK_WINDOWS)
    if not blocks:
        return spark.createDataFrame([], "id long, text_key long, start int, length int, items array<string>")

    def block(table: DataFrame, k: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k) if blocks > 1 else table

    anchored = stored(reduce(DataFrame.union, [anchors(block(wins, k), docs) for k in range(blocks)]), "windows")
    start = F.col("at") - F.col("anchor_at")
    inside = (start >= 0) & (start + F.col("length") <= F.size("w"))
    # Only functions with generated code: the word array then goes by reference, not copied for each word.
    held = lowered(F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")) == F.col("window")
    found = [
        placed_words(docs).join(F.broadcast(block(anchored, k)), (F.lower("word") == F.col("anchor")) & inside & held)
        .select("id", "text_key", start.alias("start"), "length", "items")
        for k in range(blocks)
    ]
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_key, n_words, n_hit (words inside any occurrence), items (their ids, sorted).

    Null and wordless texts have no words and no hits; repeated rows each get
    a row; no items or no documents are fine.
    """
    text = F.col(text_col)
    base = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text).alias("text_key"), words(text).alias("w"))
    # Copies of a document repeat its occurrences; sets make the counts those of one copy.
    found = occurrences(base, items, size).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    found = found.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "items", covered(F.array_sort("spans")).alias("n_hit"))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    sizes = base.select("id", "text_key", F.size("w").cast("long").alias("n_words"))
    return sizes.join(found, same, "left").select(
        "id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def covered(spans: Column) -> Column:
    """Number of places inside any of the spans (start, length), given in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"))

    return F.aggregate(spans, start, add, lambda acc: acc["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any window; columns as given."""
    text = F.col(text_col)
    base = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text).alias("text_key"), words(text).alias("w"))
    hit = occurrences(base, items, size).select(F.col("id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    same = F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (text_key(text) == F.col("__key"))
    return docs.join(hit, same, "left_anti")
