"""Encode documents to BPE token ids and decode them again."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from graphwright.llm.columns import with_text_columns
from graphwright.llm.fragments import splitter, text_runs

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(2)
def token_strings(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """For each id the bytes it stands for, and its decimal digits with a comma."""
    known = splitter(definition).token_bytes
    size = max(known) + 1
    raw, digits = np.empty(size, object), np.empty(size, object)
    raw[:] = [known.get(i, b"") for i in range(size)]
    digits[:] = [b"%d," % i for i in range(size)]
    return raw, digits


def round_trip(
    docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode each whole text and decode its ids; one row per document.

    Returns the id, on demand the token_ids themselves, n_tokens, and SHA-256 digests of the decimal ids joined by
    commas and of the decoded text. Null counts as the empty text, which has no
    tokens. The ids equal those of the tokenizers library, special tokens
    written in a text included.
    """

    def run(texts: pa.Array) -> dict[str, list]:
        raw, digits = token_strings(definition)
        out: dict[str, list] = {"token_ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for part in text_runs(texts.fill_null("").to_pylist()):
            ids, begin = splitter(definition).encode(part)
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
                own = ids[a:b]
                decoded = b"".join(raw[own].tolist())
                if with_ids:
                    out["token_ids"].append(own)
                out["n_tokens"].append(b - a)
                out["ids_sha256"].append(hashlib.sha256(b"".join(digits[own].tolist())[:-1]).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.decode("utf-8", "replace").encode()).hexdigest())
        return out

    schema = "token_ids array<int>, " * with_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, text, schema, run, (doc_id,))


def token_round_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every row of ``documents`` after encoding and decoding."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_definition(TOKENIZER))
