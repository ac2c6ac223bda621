"""The text operators against plain Python on small rows, odd rows included. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from graphwright.llm import decontamination, exact_dedup, html_text, jaccard_join, lm_scoring, quality
from graphwright.llm import substring_dedup, token_codec, token_files, toxicity

SCHEMA = "doc_id long, text string, n_chars int, block int, count string"


def made_up(rng, n):
    return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, null, empty, blank and long texts, and repeated rows."""
    rng = random.Random(5)
    base = [made_up(rng, n) for n in (1, 3, 4, 5, 40, 90, 200, 6000)]
    near = []
    for k in range(30):
        words = base[6].split()
        for _ in range(k // 6):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    more = [None, "", "  \n\t", "ÉTÉ été", base[4].upper(), base[5].replace(" ", "\n"), "x " + base[5], base[4] + " " + base[5]]
    values = [*base, *near, *more, base[4], base[4]]
    return [(k if k != 20 else None, t) for k, t in enumerate(values)] + [(7, base[0]), (7, base[0])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_benchmark_overlap(spark, docs, texts, empty):
    items = [(1, " ".join(texts[5][1].split()[10:40])), (2, "x"), (3, None), (4, ""), (4, texts[2][1]), (None, texts[4][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add("null" if i is None else str(i))
    want = []
    for i, t in texts:
        w, hit, found = split(t), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    assert rows(decontamination.benchmark_overlap(docs, benchmark)) == sorted(want, key=str)
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not w[4] for w in want)
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_exact_copies(docs, texts, empty):
    body = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    best = {}
    for i, t in texts:
        best.setdefault(body(t), []).append((-len(t or ""), float("inf") if i is None else i, i))
    want = []
    for i, t in texts:
        group, digest = best[body(t)], hashlib.sha256(body(t).encode()).hexdigest()
        first = min(group)
        want.append((i, len(t or ""), digest, first[2], len(group), i == first[2] and len(t or "") == -first[0]))
    assert rows(exact_dedup.copies(docs, digest_all=True)) == sorted(want, key=str)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(body(r.text) for r in kept.collect()) == Counter(best.keys())
    assert exact_dedup.copies(empty).count() == exact_dedup.without_copies(empty).count() == 0


def test_near_copies(docs, texts, empty):
    sets = []
    for _, t in texts:
        w = words(t)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=str)
    assert rows(jaccard_join.near_copies(docs)) == want
    assert jaccard_join.one_of_each_group(docs).columns == docs.columns
    assert jaccard_join.near_copies(empty).count() == 0


def test_one_of_each_group_keeps_one_of_repeated_rows(spark):
    values = [(1, "one two three"), (1, "one two three"), (2, "one two three"), (3, " "), (3, " "), (4, None), (4, None), (5, "other words")]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(values, "doc_id long, text string")).collect()
    assert sorted(str(r.text) for r in kept) == [" ", " ", "None", "None", "one two three", "other words"]


def test_search_in_chunks_finds_the_same_groups(docs, monkeypatch):
    whole = rows(jaccard_join.near_copies(docs))
    monkeypatch.setattr(jaccard_join, "CHUNK", 3)
    monkeypatch.setattr(jaccard_join, "LOCAL_EDGES", 0)
    assert rows(jaccard_join.near_copies(docs)) == whole


@pytest.mark.parametrize("name", [token_codec.TOKENIZER, token_files.TOKENIZER])
def test_fragments_encode_like_the_library(name):
    from tokenizers import Tokenizer

    from graphwright.llm.fragments import Splitter

    definition = token_codec.tokenizer_definition(name)
    rng = random.Random(2)
    texts = ["", " ", "it's 'sup we'll  they'RE\n\n x", "a<|endoftext|>b <|startoftext|>", "ΣΟΦΟΣ İ é 12½ 漢字"]
    texts += ["".join(rng.choice("ab' \n\ts<|1९é漢lvedtrm!") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    ids, begin = Splitter(definition).encode(texts)
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:])] == [x.ids for x in want]


def test_round_trip_and_token_files(spark, docs, texts, empty, tmp_path):
    found = token_codec.round_trip(docs, token_codec.tokenizer_definition(token_codec.TOKENIZER), with_ids=True).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(r.decoded_sha256 for r in found) == sorted(digest(t or "") for _, t in texts)
    assert all(r.ids_sha256 == digest(",".join(map(str, r.token_ids))) and r.n_tokens == len(r.token_ids) for r in found)
    definition = token_codec.tokenizer_definition(token_files.TOKENIZER)
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition)
    stored = token_files.read_token_files(spark, str(tmp_path / "ids"))
    lists = {(r.doc_id, zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in stored.collect()}
    place = 0
    for r in token_files.token_positions(stored).orderBy("start").collect():
        assert r.start == place and (r.doc_id, r.ids_crc32) in lists
        place += r.n_tokens
    token_files.write_token_files(empty, str(tmp_path / "none"), definition)
    assert token_files.token_positions(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


def test_language_model(docs, texts, empty):
    training = lm_scoring.id_remainder("doc_id", 3) != 0
    found = lm_scoring.score_texts(docs, training).collect()
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 3 == 0
    seen = Counter(w for i, t in texts if not held(i) for w in [*words(t), None])
    size, kinds = sum(seen.values()), len(seen)
    want = []
    for i, t in texts:
        w = [*words(t), None]
        base = sum(np.log10((seen[x] + 1) / (size + kinds + 1)) for x in w)
        want.append((i, not held(i), len(w), sum(seen[x] > 0 for x in w), size, round(base, 4)))
    got = [(r.doc_id, r.training, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.score < 0 for r in found)
    assert lm_scoring.score_texts(empty, training).count() == 0


def test_attention_reads_only_the_past():
    from graphwright.llm.attention import CLASSES, AttentionModel

    rng = np.random.default_rng(1)
    ids = rng.integers(0, CLASSES, 100)
    other = np.append(ids[:70], rng.integers(0, CLASSES, 30))
    model, begin = AttentionModel.new(), np.array([0, 100])
    first, second = model.score(ids, ids, begin), model.score(other, other, begin)
    assert np.allclose(first[:70], second[:70], atol=1e-4) and not np.allclose(first[70:], second[70:], atol=1e-4)
    total = sum(np.exp(model.score(np.append(ids[:40], c), np.append(ids[:40], 5), np.array([0, 41]))[40]) for c in range(CLASSES))
    assert abs(total - 1) < 1e-3


def test_repeated_passages(spark, empty):
    rng = random.Random(8)
    passage = made_up(rng, 70)
    own = [made_up(rng, 80) for _ in range(4)]
    values = [(1, f"{own[0]} {passage} {own[1]}"), (2, passage + own[2]), (3, own[3]), (4, None), (5, ""), (6, own[3] * 2)]
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(spark.createDataFrame(values, "doc_id long, text string")).collect()}
    assert found[1].kept_text == values[0][1] and len(found[1].passages) == 1 and found[1].passages[0] in passage
    assert len(found[2].kept_text) < len(values[1][1]) - 150 and own[2][40:] in found[2].kept_text
    assert found[4].n_chunks == found[5].n_chunks == 0 and found[4].kept_text == ""
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_repeated_passages_are_found_whole(spark):
    rng = random.Random(3)
    first, later = {}, {}
    for k in range(60):
        passage = made_up(rng, 51) if k % 4 else "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60))
        own = [made_up(rng, rng.randint(5, 60)) for _ in range(4)]
        first[k] = f"{own[0]} J1 {passage} K2 {own[1]}"
        later[100 + k] = (f"{own[2]} 3. ", passage, f" .4 {own[3]}") if k % 3 else ("", passage, "")
    values = [*first.items(), *((k, "".join(x)) for k, x in later.items())]
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(spark.createDataFrame(values, "doc_id long, text string")).collect()}
    assert {k: found[k].kept_text for k in first} == first
    assert {k: (found[k].passages, found[k].kept_text) for k in later} == {k: ([p], a + b) for k, (a, p, b) in later.items()}


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav>menu</nav><main><h1>A &amp; B</h1>"
        "<div class='ad'>buy</div><p>one <b>t</b>wo\n three<!-- no --><p>four<aside>side</aside><section id=comments><p>me too</p></section></main><footer>f</footer></body>"
    )
    shared = "<div>Welcome to our site home about news contact us today</div>"
    plain = [(k, f"https://a.example/{k}", f"<body>{shared}<p>own text number {k} of this page stays here as it is</p>") for k in range(10, 13)]
    pages = [(1, "https://b.example/", page), (2, None, None), (3, "x", ""), (4, "http://[", "<p>bare"), *plain]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\none two three\nfour"
    assert found[2] == found[3] == "" and found[4] == "bare"
    assert found[11] == "own text number 11 of this page stays here as it is"


def test_wrappers_do_not_hide_an_article():
    body = "<article><p>the text</p><div class='comments'><article>me too</article></div></article>"
    wrappers = ["<div class='no-sidebar'>{}</div>", "<div class='has-header'>{}</div>", "<form id=f>{}</form>", "<div class='page search'><div>{}</div></div>"]
    for wrapper in wrappers:
        assert html_text.text_blocks(f"<body><nav>menu</nav>{wrapper.format(body)}<footer>f</footer></body>") == (["the text"], True)
    assert html_text.text_blocks("<body><form><p>bare text</p></form><footer>f</footer></body>") == (["bare text"], False)
    assert html_text.text_blocks("<body><nav><article>teaser</article></nav><main class='search'>found</main></body>") == (["found"], True)


def test_runs_whose_keys_begin_alike_are_not_repeats(spark):
    numbers = [str(k) for k in range(400_000)]
    _, _, (keys,) = html_text._suffixes(pa.table({"url": ["https://a.example/"], "text": [" ".join(numbers)]}))
    order = np.argsort(keys)
    pair = order[np.flatnonzero(np.diff(keys[order] >> np.uint64(32)) == 0)[0] :][:2]
    pages = [(k, "https://a.example/", f"<p>{' '.join(numbers[at : at + 8])}</p><p>end of page {k}</p>") for k, at in enumerate(pair)]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"{' '.join(numbers[at : at + 8])}\nend of page {k}" for k, at in enumerate(pair)}


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = quality.quality_report(spark, folder).join(labels, "doc_id").where("held_out")
    assert good.where("predicted = quality").count() >= 0.9 * good.count()
    toxic = toxicity.toxicity_report(spark, folder).join(labels, "doc_id").where("held_out")
    assert toxic.where("predicted = toxic").count() >= 0.9 * toxic.count()


def test_disguised_insults_stay_close_to_their_landmark():
    model = toxicity.ToxicityModel([b"idiot", b"stupid", b"worthless"], np.eye(3), np.zeros(5), (1.0, 0.0))
    for k, word in enumerate(("idiot", "stupid", "worthless")):
        forms = [".".join(word), " ".join(word), "\u2022".join(word), f"\u201c{word}\u201d", f"\u00ab{word}\u00bb", f"you-{word}", f"so/{word}", word[:3] + "-" + word[3:]]
        close = model.closeness(pa.array([word, *forms, "x".join(word), "1" + word[1:], "a fine day", ""]))
        assert np.allclose(close[: len(forms) + 1, k], np.log(2), atol=0.01)
        assert (close[len(forms) + 1 : -2, k] > 0.1).all() and (close[-2:, k] == 0).all()


def test_classifiers_take_odd_rows(docs, texts, empty):
    model = toxicity.fit(["you idiot and moron", "what an idiot he is", "moron"], ["a fine day", "good words here", "more text"])
    insult, plain = model.score(pa.array(["an idiiot", "a fine word"]))
    assert insult > plain
    weights = quality.fit(quality.features(pa.array(["fine text"] * 4)), quality.features(pa.array(["fine text", "### $$$"])), 0.8)
    for found in (toxicity.score_toxicity(docs, model), quality.score_quality(docs, weights)):
        assert found.count() == len(texts) and found.where("score between 0 and 1").count() == len(texts)
    assert toxicity.score_toxicity(empty, model).count() == quality.score_quality(empty, weights).count() == 0
