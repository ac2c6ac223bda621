"""Find equal texts by progressive refinement: length, then prefix hash, then full hash.

Texts count as equal when they are identical without their ASCII white space.
Each step looks only at rows that the step before could not tell apart. What
passes from step to step is a bit map of fixed size, so no text is shuffled and
nothing that is broadcast grows with the data. A full map only lets more rows
through to the full hash; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.session import cut_lineage

#: Characters of the text without white space that the second step hashes.
PREFIX = 64
#: Bits in one row of a bit map (the size Spark's bitmap functions use), and rows in a map.
ROW_BITS, ROWS = 32768, 256
WHITE_SPACE = (" ", "\n", "\t", "\r", "\x0b", "\f")


def without_white_space(text: Column) -> Column:
    """The text without space, tab, LF, VT, FF and CR; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _shared(rows: DataFrame, slot: Column) -> DataFrame:
    """Bit map (row, bits) of the slots that two rows or more fall into."""
    slots = rows.select(slot.alias("slot")).groupBy("slot").count().where("count > 1")
    return slots.groupBy(F.expr(f"slot div {ROW_BITS}").alias("map_row")).agg(
        F.expr(f"bitmap_construct_agg(slot % {ROW_BITS})").alias("bits")
    )


def _flag(rows: DataFrame, slot: Column, shared: DataFrame, name: str) -> DataFrame:
    """Add whether the row's slot is set in the bit map (at most ROWS rows of 4 kB, so broadcast)."""
    rows = rows.withColumn("slot", slot).withColumn("map_row", F.expr(f"slot div {ROW_BITS}"))
    byte = F.expr(f"conv(hex(substring(bits, cast((slot % {ROW_BITS}) div 8 + 1 as int), 1)), 16, 10)")
    bit = F.expr("cast(pow(2, slot % 8) as int)")
    return (
        rows.join(F.broadcast(shared), "map_row", "left")
        .withColumn(name, F.coalesce(byte.cast("int").bitwiseAND(bit) != 0, F.lit(False)))
        .drop("map_row", "slot", "bits")
    )


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per document: doc_id, n_chars, digest, keep_id, group_size, kept.

    Of equal texts the one with the most characters stays, then the smallest
    id. ``digest`` is the SHA-256 of the text without white space. Where a
    shorter look already showed the text to be the only one of its kind, it is
    null and never computed, unless ``digest_all`` asks for a report of all.
    Null and empty texts are equal to each other. Repeated rows count as copies;
    all rows with the id and length of the kept one are marked kept. An empty
    table gives an empty result.
    """
    slots = ROW_BITS * ROWS
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.char_length(whole).cast("long").alias("n_chars"),
        without_white_space(whole).alias("body"),
    )
    by_length = F.pmod(F.char_length("body").cast("long"), F.lit(slots))
    by_prefix = F.pmod(F.xxhash64(F.char_length("body"), F.substring("body", 1, PREFIX)), F.lit(slots))
    rows = _flag(rows, by_length, cut_lineage(_shared(rows, by_length)), "same_length")
    close = cut_lineage(_shared(rows.where("same_length"), by_prefix))
    rows = _flag(rows, by_prefix, close, "same_prefix").withColumn("open", F.expr("same_length and same_prefix"))
    digest = F.sha2("body", 256)
    rows = cut_lineage(rows.select("doc_id", "n_chars", "open", digest if digest_all else F.when(F.col("open"), digest)).toDF(
        "doc_id", "n_chars", "open", "digest"
    ))
    groups = cut_lineage(
        rows.where("open")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(F.struct("n_chars", -F.col("doc_id"))).alias("best"))
        .where("group_size > 1")
        .select("digest", "group_size", F.col("best.n_chars").alias("keep_chars"), (-F.col("best.col2")).alias("keep_id"))
    )
    alone = F.expr("group_size is null")
    grouped = rows.where("open").join(groups, "digest", "left").select(
        "doc_id",
        "n_chars",
        "digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.expr("group_size is null or (doc_id <=> keep_id and n_chars = keep_chars)").alias("kept"),
    )
    unique = rows.where("not open").select(
        "doc_id", "n_chars", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return unique.unionByName(grouped)


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``copies`` keeps, all columns unchanged; of repeated rows one stays."""
    found = cut_lineage(copies(docs, doc_id, text).where("group_size > 1"))
    key = F.xxhash64("doc_id", "n_chars", "digest")
    found = found.groupBy(key.alias("__copy")).agg(F.first("kept").alias("kept"), F.count("*").alias("times"))
    found = cut_lineage(found.where("not kept or times > 1"))
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    own = F.xxhash64(F.col(f"`{doc_id}`"), F.char_length(whole).cast("long"), F.sha2(without_white_space(whole), 256))
    rows = docs.withColumn("__copy", own)
    once = rows.join(found.where("kept"), "__copy", "left_semi").dropDuplicates(["__copy"])
    return rows.join(found, "__copy", "left_anti").unionByName(once).drop("__copy")


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of ``documents`` stays for every row, with the digest of each text."""
    found = copies(spark.read.parquet(f"{folder}/documents.parquet"), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
