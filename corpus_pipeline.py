"""Turn raw documents into token ids for training: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, folder), works on all that the stage before it kept,
and returns a table; ``run`` writes each one as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphwright.llm import decontamination, exact_dedup, jaccard_join, quality, token_codec
from graphwright.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.only_good(docs, quality.trained_on(spark, folder, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of texts that are equal without white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return jaccard_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage worth a twentieth of their words."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return token_codec.round_trip(docs, token_codec.tokenizer_definition(token_codec.TOKENIZER), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; the result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
