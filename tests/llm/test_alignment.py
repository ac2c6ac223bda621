"""Token alignment against the two libraries and a walk over their tokens. Texts are made up for these tests."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphwright.llm import alignment
from graphwright.llm.token_codec import tokenizer_definition


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], alignment.PIECE_TOKENIZER).read_bytes()


def made_up(rng):
    words = ["the", "Tokenizer's", "  ", "\n", "été", "漢字", "12,5", "naïve", "<|endoftext|>", "<s>", "\t x", "a" * 40, "🙂", "(re)pair", "\x1c", " b"]
    return "".join(rng.choice(words) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randint(1, 30)))


def walk(a, b, size_a, size_b):
    """Overlapping pairs and groups, token by token."""
    links, groups, i, j, end_a, end_b, left = [], [], 0, 0, size_a(a[0]), size_b(b[0]), [[], []]
    left[0].append(a[0]), left[1].append(b[0])
    while True:
        links.append((a[i], b[j]))
        together = end_a == end_b
        if together:
            groups.append("|".join(",".join(map(str, side)) for side in left))
            left = [[], []]
            if i + 1 == len(a):
                return links, ";".join(groups)
        if together or end_a < end_b:
            step_a = True
        else:
            step_a = False
        if together or not step_a:
            j += 1
            end_b += size_b(b[j])
            left[1].append(b[j])
        if step_a:
            i += 1
            end_a += size_a(a[i])
            left[0].append(a[i])


def test_alignment_equals_a_walk_over_the_tokens(spark, model):
    rng = random.Random(6)
    texts = [made_up(rng) for _ in range(150)] + [None, "", " ", "▁ is a space there", "x", "x"]
    definition = tokenizer_definition(alignment.BYTE_TOKENIZER)
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    own = alignment.aligner(definition, model)
    coded = {}
    for k, text in enumerate(texts):
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            if b"".join(own.a_bytes[a]) == (" " + text).encode() == b"".join(own.b_bytes[b]):
                coded[k] = (len(a), len(b), *walk(a, b, lambda i: len(own.a_bytes[i]), lambda i: len(own.b_bytes[i])))
    assert len(coded) >= 150 and 153 not in coded
    count = Counter(link for *_, links, _ in coded.values() for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = {k: (0, 0, 0, 0, 0, 0, "") for k in range(len(texts))}
    for k, (n_a, n_b, links, groups) in coded.items():
        want[k] = (n_a, n_b, groups.count(";") + 1, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups)
    docs = spark.createDataFrame([(k, t, 1, "z") for k, t in enumerate(texts)], "doc_id long, text string, block int, id string")
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, definition, model).collect()} == want
    assert alignment.align_tokens(docs.limit(0), definition, model).count() == 0


def test_products_equal_those_of_full_matrices(model):
    own = alignment.aligner(tokenizer_definition(alignment.BYTE_TOKENIZER), model)
    _, _, _, found = own.align(["Tokenization", "matters", "été", "12345678"])
    for (i, j, value), (a, b) in (
        (found.overlaps(), [np.equal.outer(np.repeat(np.arange(len(e)), np.diff(e, prepend=0)), np.arange(len(e))).T.astype(int) for e in (found.a_ends, found.b_ends)]),
        (found.shared_groups(), [np.equal.outer(g, np.arange(len(found.cuts))).astype(int) for g in found.groups()]),
    ):
        full = a @ b.T
        assert np.array_equal(np.column_stack([i, j]), np.argwhere(full)) and np.array_equal(value, full[i, j])
