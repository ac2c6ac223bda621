"""Align the tokens of two tokenizers over the same bytes.

Each tokenizer's tokens are a sparse 0/1 matrix of tokens by bytes. The product of
one with the other's transpose, taken row by row (Gustavson's method), holds a value
where two tokens overlap: how many bytes they share. Cuts that both tokenizers make
part the text into groups; the product of the tokens-by-groups matrices links all
tokens that share a group.

Neither tokenizer ever joins text across a single space before a word, so texts are
cut there. Fragments repeat a lot: each worker aligns a distinct one once and keeps
it in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm.fragments import byte_letters, text_runs
from graphwright.llm.key_counts import in_blocks, split_keys, totals_of, with_totals
from graphwright.llm.token_codec import tokenizer_definition
from graphwright.session import cut_lineage

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A single space before a word.
CUT = re.compile(r"(?<! ) (?=\S)")
#: Distinct fragments, and bytes of their records, that a worker remembers before it starts anew.
REMEMBERED = 1 << 20
REMEMBERED_BYTES = 256 << 20
#: Odd multiplier that spreads id pairs over 32 bits, and its inverse.
SPREAD = 0x9E3779B1
SPREAD_INVERSE = pow(SPREAD, -1, 1 << 32)


@dataclass
class Csr:
    """A sparse 0/1 matrix: row ``i`` has its columns in ``indices[indptr[i] : indptr[i + 1]]``."""

    indptr: np.ndarray
    indices: np.ndarray
    columns: int

    @classmethod
    def of_ranges(cls, ends: np.ndarray) -> Csr:
        """Row ``i`` holds the columns from the end of the row before it up to ``ends[i]``."""
        indptr = np.concatenate(([0], ends)).astype(np.int64)
        return cls(indptr, np.arange(indptr[-1]), int(indptr[-1]))

    @classmethod
    def of_members(cls, column: np.ndarray, columns: int) -> Csr:
        """Row ``i`` holds the one column ``column[i]``."""
        return cls(np.arange(len(column) + 1), column.astype(np.int64), columns)

    def transposed(self) -> Csr:
        counts = np.bincount(self.indices, minlength=self.columns)
        row = np.repeat(np.arange(len(self.indptr) - 1), np.diff(self.indptr))
        return Csr(np.concatenate(([0], np.cumsum(counts))), row[np.argsort(self.indices, kind="stable")], len(self.indptr) - 1)

    def product(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the entries of ``self`` times ``other``, by row, then column.

        Each row adds up those rows of ``other`` that its own columns name.
        """
        row = np.repeat(np.arange(len(self.indptr) - 1), np.diff(self.indptr))
        sizes = np.diff(other.indptr)[self.indices]
        shift = other.indptr[self.indices] - np.cumsum(sizes) + sizes
        column = other.indices[np.repeat(shift, sizes) + np.arange(sizes.sum())]
        key = np.sort(np.repeat(row, sizes) * other.columns + column, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
        return key[first] // other.columns, key[first] % other.columns, np.diff(np.append(first, len(key)))


@dataclass
class Alignment:
    """Tokens of some texts laid end to end: ids, the text and group of each, and how many groups there are."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    cuts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.cuts = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token of both sides."""
        return np.searchsorted(self.cuts, self.a_ends), np.searchsorted(self.cuts, self.b_ends)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the tokens that overlap, and the number of bytes they share."""
        return Csr.of_ranges(self.a_ends).product(Csr.of_ranges(self.b_ends).transposed())

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the tokens that belong to the same group."""
        a, b = (Csr.of_members(side, len(self.cuts)) for side in self.groups())
        return a.product(b.transposed())


class Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Aligner:
    """Encodes texts with a byte-level and a piece tokenizer and keeps how fragments align."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.pieces = SentencePieceProcessor(model_proto=model)
        letters, vocab = byte_letters(), json.loads(definition)["model"]["vocab"]
        self.a_bytes = np.full(max(vocab.values()) + 1, b"", object)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(letters[c] for c in token if c in letters)
        self.b_bytes = np.full(self.pieces.get_piece_size(), b"", object)
        for i in range(len(self.b_bytes)):
            piece = self.pieces.id_to_piece(i)
            if self.pieces.is_byte(i):
                self.b_bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (self.pieces.is_control(i) or self.pieces.is_unknown(i)):
                self.b_bytes[i] = piece.replace("▁", " ").encode()
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        digits = lambda size, mark: np.array([b"%d%s" % (i, mark) for i in range(size)] + [None], object)[:-1]
        self.a_digits = digits(len(self.a_sizes), b","), digits(len(self.a_sizes), b"|")
        self.b_digits = digits(len(self.b_sizes), b","), digits(len(self.b_sizes), b";")
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.held = Numbers(), 0
        self.sizes = np.zeros((0, 4), np.int64)
        self.text = np.zeros(0, object)
        self.links, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, fragments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each fragment, which follows a space, by both tokenizers."""
        coded = self.tokenizer.encode_batch_fast([" " + x for x in fragments], add_special_tokens=False)
        return [x.ids for x in coded], self.pieces.encode(fragments, num_threads=1)

    def align(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Alignment]:
        """Whether each fragment's tokens spell it on both sides, the token counts, and the alignment of those that do."""
        coded = self.encode(fragments)
        spelt = [b" " + x.encode() for x in fragments]
        sizes, good = np.array([len(x) for x in spelt], np.int64), np.ones(len(fragments), bool)
        sides = []
        for lists, raw, size in zip(coded, (self.a_bytes, self.b_bytes), (self.a_sizes, self.b_sizes)):
            ids, counts = np.array([i for x in lists for i in x], np.int64), np.array([len(x) for x in lists], np.int64)
            if (_span_sums(size[ids], np.append(0, np.cumsum(counts))) != sizes).any() or b"".join(raw[ids]) != b"".join(spelt):
                good &= [b"".join(raw[x]) == y for x, y in zip(lists, spelt)]
            sides.append((ids, counts))
        (a, n_a), (b, n_b) = ((ids[np.repeat(good, counts)], counts * good) for ids, counts in sides)
        return good, n_a, n_b, Alignment(a, b, np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))

    def _learn(self, fragments: list[str]) -> None:
        good, n_a, n_b, found = self.align(fragments)
        owner_a, owner_b = (np.repeat(np.arange(len(good)), n) for n in (n_a, n_b))
        i, j, _ = found.overlaps()
        links = (found.a[i] * len(self.b_sizes) + found.b[j]).astype(np.uint32)
        n_links = np.bincount(owner_a[i], minlength=len(good))
        group_a, group_b = found.groups()
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        n_groups = np.bincount(owner_a[last_a], minlength=len(good))
        words = np.concatenate([np.where(last, ends[ids], commas[ids]) for last, (commas, ends), ids in
                                ((last_a, self.a_digits, found.a), (last_b, self.b_digits, found.b))])
        words = words[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        text = np.empty(len(good), object)
        text[:] = [b"".join(words[x:y]) for x, y in zip([0, *stops[:-1]], stops)]
        self.sizes = np.concatenate([self.sizes, np.column_stack([n_a, n_b, n_groups, ~good])])
        self.text = np.concatenate([self.text, text])
        self.links = np.concatenate([self.links, links])
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(n_links))
        self.held += sum(map(len, text)) + sum(map(len, fragments)) + 4 * len(links)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' fragments, and where each text's begin; a text that its tokens don't spell has none."""
        if len(self.numbers) > REMEMBERED or self.held > REMEMBERED_BYTES:
            self._forget()
        known, lists = len(self.numbers), []
        for text in texts:
            parts = CUT.split(" " + text) if text else [""]
            parts[0] = parts[0][1:]
            lists.append(list(map(self.numbers.__getitem__, parts if parts[0] else parts[1:])))
        for run in text_runs(islice(self.numbers, known, None)):
            self._learn(run)
        bad = self.sizes[:, 3].astype(bool)
        if bad.any():
            lists = [[] if bad[x].any() else x for x in lists]
        begin = np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64)))
        return np.array([n for x in lists for n in x], np.int64), begin

    def pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct fragments, their links as spread keys, and where each fragment's links begin."""
        used = np.unique(numbers)
        size = self.begin[used + 1] - self.begin[used]
        stops = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(self.begin[used] - stops[:-1], size) + np.arange(stops[-1])
        return used, self.links[at] * np.uint32(SPREAD), stops


@lru_cache(1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizer files' contents."""
    return Aligner(definition, model)


def _wide(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint64) << np.uint64(32)


def _span_sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[begin[1:]] - total[begin[:-1]]


def pair_totals(blocked: DataFrame, buckets: int, definition: str, model: bytes) -> DataFrame:
    """How many links of the corpus join each id pair, for every block's own pairs: (block, bucket, totals, best).

    ``best`` stands in one row of each bucket: ids of the second tokenizer with their
    highest total there.
    """
    pieces = len(aligner(definition, model).b_sizes)

    def send(table: pa.Table) -> pa.Table:
        own = aligner(definition, model)
        numbers, _ = own.read(table["text"].to_pylist())
        used, links, stops = own.pairs(numbers)
        times = np.repeat(np.bincount(np.searchsorted(used, numbers), minlength=len(used)), np.diff(stops))
        order = np.argsort(links)
        links, times = links[order], times[order]
        first = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1]))) if len(links) else np.zeros(0, int)
        keys, weights = links[first], np.add.reduceat(times, first).astype(np.uint32) if len(first) else times
        at = split_keys(_wide(keys), buckets)
        spans = [(b, i, j) for b, (i, j) in enumerate(zip(at[:-1], at[1:])) if j > i]
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int32()),
                "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                "keys": pa.array([keys[i:j].tobytes() for _, i, j in spans], pa.binary()),
                "weights": pa.array([weights[i:j].tobytes() for _, i, j in spans], pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        keys, weights = (np.frombuffer(b"".join(x.as_py() for x in table[c]), np.uint32) for c in ("keys", "weights"))
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        total = np.add.reduceat(weights[order].astype(np.uint64), np.flatnonzero(new))
        each = np.empty(len(keys), np.uint64 if total.max() >> np.uint64(32) else np.uint32)
        each[order] = total[np.cumsum(new) - 1]
        best = np.zeros(pieces, np.uint64)
        np.maximum.at(best, ordered[new] * np.uint32(SPREAD_INVERSE) % np.uint32(pieces), total)
        stops = np.cumsum([len(x.as_py()) // 4 for x in table["keys"]])
        held = [{"id": int(i), "n": int(best[i])} for i in np.flatnonzero(best)]
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "totals": pa.array([each[a:b].tobytes() for a, b in zip([0, *stops[:-1]], stops)], pa.binary()),
                "best": pa.array([held] + [None] * (len(stops) - 1), pa.list_(pa.struct({"id": pa.int32(), "n": pa.int64()}))),
            }
        )

    sent = blocked.groupBy("block").applyInArrow(send, "block int, bucket int, keys binary, weights binary")
    schema = "block int, bucket int, totals binary, best array<struct<id: int, n: long>>"
    return cut_lineage(sent.groupBy("bucket").applyInArrow(add, schema))


def align_tokens(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in each document, weighed by how often their ids meet in the corpus.

    Returns the id; n_a, n_b, n_groups and n_links; ``n_best``, the links whose id
    pair is the most frequent one of its second id, ties included; ``count_sum``, the
    sum of all links' pair counts; and ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2``. A document that is null or empty, or that the tokens of
    either side don't spell byte for byte, has no tokens. Repeated rows count each.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    blocked, _, buckets = in_blocks(rows)
    totals = pair_totals(blocked, buckets, definition, model)
    most = np.zeros(len(aligner(definition, model).b_sizes), np.int64)
    # one row for each id of the second vocabulary at most
    for r in totals.select(F.explode("best").alias("x")).groupBy("x.id").agg(F.max("x.n").alias("n")).collect():
        most[r.id] = r.n

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = aligner(definition, model)
        numbers, begin = own.read(table["text"].to_pylist())
        used, links, stops = own.pairs(numbers)
        keys, where = np.unique(links, return_inverse=True)
        count = totals_of(_wide(keys), answers, buckets)[where] if len(keys) else np.zeros(0, np.int64)
        best = count == most[links * np.uint32(SPREAD_INVERSE) % np.uint32(len(most))]
        of_used = np.column_stack([own.sizes[used, :3], np.diff(stops), _span_sums(best, stops), _span_sums(count, stops)])
        of_part = of_used[np.searchsorted(used, numbers)]
        sums = {n: _span_sums(of_part[:, k], begin) for k, n in enumerate(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))}
        groups = [b"".join(own.text[numbers[i:j]])[:-1] for i, j in zip(begin[:-1].tolist(), begin[1:].tolist())]
        return pa.table({doc_id: table["id"]} | sums | {"groups": pa.array(groups, pa.binary()).cast(pa.string())})

    counts = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    kind = rows.schema["id"].dataType.simpleString()
    return with_totals(blocked, totals, finish, f"`{doc_id}` {kind}, {counts}, groups string")


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every row of ``documents``, with a digest of the groups."""
    model = Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER).read_bytes()
    found = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_definition(BYTE_TOKENIZER), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*found.columns[:-1], digest.alias("groups_sha256"))
