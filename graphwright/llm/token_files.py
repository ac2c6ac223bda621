"""Token ids of a corpus as ORC files that readers can prune and split.

The files hold one row per document in ascending id order. ORC stores the ids in
run-length encoded stripes; row indexes and Bloom filters on the document id let
a reader skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm.columns import with_text_columns
from graphwright.llm.fragments import splitter, text_runs
from graphwright.llm.token_codec import tokenizer_definition
from graphwright.session import cut_lineage, scratch_path

TOKENIZER = "word_bpe_49k.json"
#: Id written after each document.
END = 2
STRIPE_BYTES = 16 << 20


def write_token_files(docs: DataFrame, path: str, definition: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the documents and write (doc_id, token_ids) in ascending id order to a new folder.

    Each list ends with END, so a null or empty text gives a list of one id.
    """

    def run(texts: pa.Array) -> dict[str, object]:
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in text_runs(texts.fill_null("").to_pylist()):
            coded, begin = splitter(definition).encode(part)
            ids.append(np.insert(coded, begin[1:], END))
            sizes.append(np.diff(begin) + 1)
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        with_text_columns(rows, "text", "token_ids array<int>", run, ("doc_id",))
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_token_files`` wrote; filters on doc_id skip stripes."""
    return spark.read.schema("doc_id long, token_ids array<int>").orc(path)


def token_positions(files: DataFrame) -> DataFrame:
    """For each document where its ids start in the whole sequence, how many there are, and their CRC-32.

    ``start`` counts the ids of all documents before it in ascending id order;
    rows with the same id follow each other by length and checksum.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ids, begin = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(begin).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["doc_id", "n_tokens", "ids_crc32"],
            )

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            total = before + np.cumsum(batch.column("n_tokens").to_numpy())
            yield batch.append_column("upto", pa.array(total, pa.int64()))
            before = int(total[-1]) if len(total) else before

    rows = cut_lineage(files.select("doc_id", "token_ids").mapInArrow(checksums, "doc_id long, n_tokens long, ids_crc32 long"))
    rows = rows.repartitionByRange("doc_id", "n_tokens", "ids_crc32").sortWithinPartitions("doc_id", "n_tokens", "ids_crc32")
    rows = rows.withColumn("part", F.spark_partition_id())
    rows = cut_lineage(rows.mapInArrow(running, "doc_id long, n_tokens long, ids_crc32 long, part int, upto long"))
    before, starts = 0, []
    for part, size in sorted(rows.groupBy("part").agg(F.max("upto")).collect()):
        starts.append((part, before))
        before += size
    offsets = rows.sparkSession.createDataFrame(starts, "part int, shift long")
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", F.expr("shift + upto - n_tokens").alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of ``documents``, read them back and locate each document in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_definition(TOKENIZER))
    return token_positions(read_token_files(spark, path))
