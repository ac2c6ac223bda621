"""Which blocks of a page count as its text, on made-up and broken markup."""

import random
import time

import numpy as np
import pytest

from graphwright.llm import arrays, html_text
from graphwright.llm.html_text import main_text, text_blocks


@pytest.mark.parametrize("name", ["post promo", "social", "search", "sponsored banner"])
def test_the_name_of_an_article_never_removes_it(name):
    page = f"<div>By A. Writer</div><article class='{name}'><p>the text</p></article>"
    assert text_blocks(page) == (["the text"], True)


def test_names_inside_an_article():
    page = "<article><p>one</p><section class='related work'><p>two</p></section><div class='ad top'>buy</div><div class='related'>more</div><div class='comments open'>me too</div></article>"
    assert text_blocks(page) == (["one", "two"], True)


@pytest.mark.parametrize("part", ["<p a ", "<script ", "<!x ", "<p 'a ", '<p a="b ', "<div>", "<div></x>", "</div>", "<!-- ", "<a b='>\""])
def test_broken_pages_take_time_in_proportion(part):
    begin = time.process_time()
    text_blocks("<p>start</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 5


def test_an_article_in_a_script_does_not_stop_the_comparison_of_a_host(spark):
    shared = "<div>Welcome to our site home about news contact us today</div><script>var a = '<article>'</script><!-- <main> -->"
    pages = [(k, "https://a.example/", f"{shared}<p>own text number {k} of this page stays here as it is</p>") for k in (10, 11)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"own text number {k} of this page stays here as it is" for k in (10, 11)}


def test_suffix_array():
    rng = np.random.default_rng(5)
    for size, kinds in ((1, 1), (9, 1), (200, 2), (300, 50)):
        values = rng.integers(0, kinds, size)
        assert arrays.suffix_array(values).tolist() == sorted(range(size), key=lambda k: values[k:].tolist())


def test_a_template_is_known_from_pages_with_an_article(spark):
    notice = "Welcome to our site home about news contact us today"
    pages = [
        (1, "https://a.example/1", f"<div>{notice}</div><article><p>the text</p></article>"),
        (2, "https://A.example/2", f"<div>{notice}</div><p>a page without an article</p>"),
        (3, "https://b.example/3", f"<div>{notice}</div><p>a page of another host</p>"),
    ]
    found = {r.page_id: (r.text, r.n_template) for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: ("the text", 10), 2: ("a page without an article", 10), 3: (f"{notice}\na page of another host", 0)}


@pytest.mark.parametrize("part_bytes", [1 << 22, 3000])
def test_host_comparison_equals_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(html_text, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    stock = [" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(1, 14))) for _ in range(40)]
    pages = []
    for k in range(90):
        blocks = [rng.choice(stock) if rng.random() < 0.6 else f"{rng.choice(stock)} own{k}" for _ in range(rng.randint(0, 7))]
        pages.append((k, f"http://{'aaab'[k % 4]}.example/{k}", blocks))

    def runs(blocks):
        words = " ".join(blocks).split()
        return [tuple(words[i : i + 8]) for i in range(len(words) - 7)]

    expected = {}
    for k, url, blocks in pages:
        others = {r for n, u, b in pages if n != k and u[:9] == url[:9] for r in runs(b)}
        covered = {i + j for i, r in enumerate(runs(blocks)) if r in others for j in range(8)}
        kept, at = [], 0
        for block in blocks:
            size = len(block.split())
            if not covered.issuperset(range(at, at + size)):
                kept.append(block)
            at += size
        expected[k] = ("\n".join(kept or blocks), len(covered))
    assert any(0 < len(t.split("\n")) < len(b) for (_, _, b), (t, _) in zip(pages, expected.values()))
    rows = [(k, url, "".join(f"<p>{b}</p>" for b in blocks)) for k, url, blocks in pages]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_template) for r in found} == expected
