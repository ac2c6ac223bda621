"""Token files: every character as the library encodes it, files in id order, starts from sorted ids. All texts are made up."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from graphwright.llm import token_codec, token_files
from graphwright.llm.fragments import Splitter


@pytest.mark.parametrize("name", [token_codec.TOKENIZER, token_files.TOKENIZER])
def test_all_characters_are_encoded_like_the_library(name):
    definition = token_codec.tokenizer_definition(name)
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{chr(c)}" for c in codes[k : k + 512]) for k in range(0, len(codes), 512)]
    ids, begin = Splitter(definition).encode(texts)
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    wrong = [k for k, (a, b, x) in enumerate(zip(begin[:-1], begin[1:], want)) if ids[a:b].tolist() != x.ids]
    assert [hex(codes[k * 512]) for k in wrong] == []


def test_files_hold_the_documents_in_id_order(spark, tmp_path):
    texts = {k * 7 % 211: f"text {k} " * (k % 5) for k in range(211)}
    docs = spark.createDataFrame([*texts.items(), (None, None)], "doc_id long, text string").repartition(5)
    definition = token_codec.tokenizer_definition(token_files.TOKENIZER)
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition)
    stored = pa.concat_tables(orc.read_table(f) for f in sorted(Path(tmp_path / "ids").glob("part-*.orc")))
    assert stored["doc_id"].to_pylist() == [None, *sorted(texts)]
    library = Tokenizer.from_str(definition)
    want = [[*library.encode(texts.get(k, ""), add_special_tokens=False).ids, token_files.END] for k in stored["doc_id"].to_pylist()]
    assert stored["token_ids"].to_pylist() == want
    start, places = 0, {}
    for k, ids in zip([None, *sorted(texts)], want):
        places[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.token_positions(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == places
