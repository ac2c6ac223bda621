"""The corpus pipeline from end to end: planted faults go, clean documents stay. All texts are made up for this test."""

import hashlib
import random

import corpus_pipeline


def sentences(rng, words):
    text = [" ".join("".join(rng.choice("aeinrstlmd") for _ in range(rng.randint(2, 8))) for _ in range(12)) for _ in range(words // 12)]
    return " ".join(s.capitalize() + "." for s in text)


def test_planted_faults_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(9)
    good = {k: sentences(rng, 96) for k in range(60)}
    junk = {k: " ".join(rng.choice(["###", "$$$", "|||", "0x9f", "@@", "12345"]) for _ in range(80)) for k in range(100, 160)}
    question = sentences(rng, 36)
    near = good[2].split()
    near[50] = "changed"
    planted = {200: good[1].replace(" ", "\n  "), 201: " ".join(near), 202: f"{sentences(rng, 48)} {question} {sentences(rng, 48)}", 203: None, 204: ""}
    rows = [(k, t, "en", "made-up", len(t or "")) for k, t in [*good.items(), *junk.items(), *planted.items()]]
    tables = {
        "documents": ([*rows, rows[5], (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([*((k, 1, 0) for k in good), *((k, 0, None) for k in junk), (None, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, question), (2, None), (None, "")], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in found if r.n_tokens]
    assert len(kept) == len(set(kept))
    assert set(kept) - {2, 201} == set(good) - {1, 2} | {200}
    assert len({2, 201} & set(kept)) == 1
    texts = {**good, **planted}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found if r.n_tokens)
