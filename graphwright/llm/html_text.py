"""Extract the main text of web pages.

Markup decides where it speaks: text inside an article or main element counts,
menus, headers, footers, sidebars, adverts, forms, scripts and reader comments
don't. A form or a telling class name around an article, or its own, says nothing
about it. The site tells its template: the text that a host's pages have outside of
their articles goes into a suffix array, where runs of RUN words or more that several
pages share stand side by side. On pages without an article, blocks made of such runs
go. A large host has an array for each part of its pages, and the parts tell each
other the first RUN words of their suffixes, so that no shared run is missed.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.llm import arrays
from graphwright.llm.columns import with_text_columns
from graphwright.llm.key_counts import BUCKET_BYTES, count_keys, totals_of, with_totals
from graphwright.session import cut_lineage

RUN = 8
#: A host with more markup than this is dealt out in parts.
PART_BYTES = 4 << 20
#: The host in a URL, for Python and Spark alike.
HOST = r"^[ \t]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^<>"'])*"""
#: A tag that never ends goes up to the next one, so no part of a page is read again and again.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9]*)({ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?][^<>]*(?:>|(?=<)|\Z)|[^<]+|<",
    re.I | re.S,
)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stay open without an end tag, so they say nothing about what encloses a text.
OPEN_ENDED = set("p li dt dd tr td th thead tbody tfoot option colgroup".split())
MAIN = {"article", "main"}
CHROME = set("nav footer aside menu dialog button head".split())
CHROME_WORDS = re.compile(
    r"(?:^|\s)(?:nav|navbar|navigation|menu|header|footer|sidebar|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal"
    r"|comments?|disqus|share|social|related|newsletter|subscribe|breadcrumbs?|complementary|contentinfo|search)(?:$|\s)",
    re.I,
)
#: Names that never belong to the text of an article; there, others have to stand alone.
FOREIGN_WORDS = re.compile(r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|comments?|disqus|newsletter|subscribe|cookies?|sidebar)(?:$|\s)", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WHITE_SPACE = re.compile(r"\s+")


def _names_chrome(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element is no part of the page's text."""
    for values in NAMES.findall(attributes):
        value = "".join(values)
        if CHROME_WORDS.search(value) and (not in_article or FOREIGN_WORDS.search(value) or all(map(CHROME_WORDS.search, value.split()))):
            return True
    return False


def text_blocks(page: str) -> tuple[list[str], bool]:
    """The page's text blocks outside of its chrome, and whether an article or main element marks them."""
    own, _, found = _sorted_blocks(page)
    return own, found


def _sorted_blocks(page: str) -> tuple[list[str], list[str], bool]:
    """The blocks of ``text_blocks``, all blocks outside of articles, and whether there is an article."""
    inside: list[tuple[str, bool, bool, bool, bool]] = []
    marked, other, veiled, outside, part = [], [], [], [], []
    found, still_open = False, Counter()

    def flush() -> None:
        if part:
            text = WHITE_SPACE.sub(" ", html.unescape("".join(part))).strip()
            _, chrome, veil, main, _ = inside[-1] if inside else ("", False, False, False, False)
            if text and not chrome:
                (veiled if veil else marked if main else other).append(text)
            if text and (chrome or veil or not main):
                outside.append(text)
            part.clear()

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                part.append(token[0])
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if name == "br":
            part.append(" ")
            continue
        flush()
        if name in VOID or name in OPEN_ENDED or token[4].endswith("/"):
            continue
        if token[2]:
            while still_open[name]:
                last = inside.pop()[0]
                still_open[last] -= 1
                if last == name:
                    break
            continue
        _, chrome, veil, main, article = inside[-1] if inside else ("", False, False, False, False)
        # what an article is called says nothing against it, unless it lies within another one
        own_text = name in ("html", "body", "main") or (name == "article" and not article)
        named = bool(token[4]) and not own_text and _names_chrome(token[4], article)
        chrome = chrome or name in CHROME or (name == "header" and not main)
        # An article within an article is a comment or the like, which what encloses it may rule out.
        veil = named or name == "form" or (veil and (name not in MAIN or article))
        main = main or (name in MAIN and not chrome and not veil)
        found = found or main
        still_open[name] += 1
        inside.append((name, chrome, veil, main, article or name == "article"))
    flush()
    return marked if found else other or veiled, outside, found


def _host(url: str | None) -> int:
    found = re.match(HOST, url or "")
    name = (found[1] if found else "").encode() or b"-"
    return int(arrays.range_hashes(np.frombuffer(name, np.uint8), np.array([0]), np.array([len(name)]))[0])


def _words(blocks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many words each block has, and a number for each word."""
    data, offsets = arrays.text_buffer(pa.array([x + " " for x in blocks], pa.string()))
    starts, ends, first = arrays.word_bounds(data, offsets, arrays.SPACE)
    return np.diff(first), arrays.range_hashes(data, starts, ends)


def _suffixes(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """For each page, whose ``text`` has a block a line: the words in each block, all words, and a key for each RUN words."""
    sizes, words, keys = [], [], []
    for url, text in zip(table["url"].to_pylist(), table["text"].to_pylist()):
        size, own = _words(text.split("\n"))
        runs = arrays.shingle_hashes(own, np.array([0, len(own)]), RUN)[0] if len(own) >= RUN else np.zeros(0, np.uint64)
        sizes.append(size)
        words.append(own)
        keys.append(arrays.mix(runs ^ np.uint64(_host(url))))
    return sizes, words, keys


def shared_runs(pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each word of each page, whether another of the pages has the same RUN words from there on."""
    sizes = np.array([len(x) for x in pages])
    # a mark of its own ends every page, so no suffixes are equal beyond the end of one
    words = np.unique(np.concatenate(pages), return_inverse=True)[1] + len(pages)
    words = np.insert(words, np.cumsum(sizes), np.arange(len(pages)))
    owner = np.repeat(np.arange(len(pages)), sizes + 1)
    order = arrays.suffix_array(words)
    padded = np.concatenate((words, np.full(RUN, -1)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([padded[order[1:] + k] != padded[order[:-1] + k] for k in range(RUN)], axis=0)
    at = np.flatnonzero(new)
    several = np.minimum.reduceat(owner[order], at) < np.maximum.reduceat(owner[order], at)
    shared = np.empty(len(order), bool)
    shared[order] = several[np.cumsum(new) - 1]
    return [x[:-1] for x in np.split(shared, np.cumsum(sizes + 1)[:-1])]


def _by_host(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with ``block``, the same for a host's pages or a part of them, and ``split``, whether its host has parts."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")), letters, letters.lower())
    rows = rows.withColumn("host", host)
    sizes = cut_lineage(rows.groupBy("host").agg(F.sum(F.octet_length("text") + F.lit(16)).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # no more hosts than the input has parts, so this table stays small
    large = sizes.where(F.col("size") > PART_BYTES).select("host", (F.col("size") / PART_BYTES + 1).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("page_id", "url", "text"), F.col("parts"))
    shelves = total // PART_BYTES + 1
    block = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("host"), F.lit(shelves))).otherwise(
        shelves + F.pmod(F.xxhash64("host", part), F.lit(1 << 30))
    )
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn("block", block.cast("int"))
    return dealt.withColumn("split", F.col("parts").isNotNull()), 1 << int(total // BUCKET_BYTES).bit_length()


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every page, its blocks joined by line feeds, and ``n_template``.

    White space inside a block becomes one space. Null and empty pages, and pages
    without text, give an empty text. A page whose every block repeats on its host
    is a copy rather than a template, and keeps its text. ``n_template`` counts the
    words outside of an article, or in the text blocks of a page without one, in runs
    that other pages of the host share. Repeated rows each give a row.
    """
    rows = pages.select(
        F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{page}`").cast("string"), F.lit("")).alias("text")
    )
    dealt, buckets = _by_host(rows)

    def read(texts: pa.Array) -> dict[str, object]:
        found = [_sorted_blocks(x) for x in texts.to_pylist()]
        return {
            "article": ["\n".join(own) if marked else None for own, _, marked in found],
            "compared": ["\n".join(outside if marked else own) for own, outside, marked in found],
        }

    def blocks_of(part: DataFrame, *keep: str) -> DataFrame:
        return with_text_columns(part, "text", "article string, compared string", read, ("block", *keep)).withColumnRenamed("compared", "text")

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.unique(k) for k in _suffixes(table)[2]]), return_counts=True)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, words, keys = _suffixes(table)
        hosts = defaultdict(list)
        for k, x in enumerate(table["url"].to_pylist()):
            hosts[_host(x)].append(k)
        shared = [np.zeros(0, bool)] * len(words)
        for own in hosts.values():
            for k, found in zip(own, shared_runs([words[k] for k in own])):
                shared[k] = found
        if answers.num_rows:
            known = np.unique(np.concatenate(keys))
            repeated = totals_of(known, answers, buckets) > 1
            for found, key in zip(shared, keys):
                found[: len(key)] |= repeated[np.searchsorted(known, key)]
        texts, template = [], []
        for article, text, size, found in zip(table["article"].to_pylist(), table["text"].to_pylist(), sizes, shared):
            again = np.flatnonzero(found)
            cover = np.zeros(len(found) + RUN + 1, np.int64)
            cover[again] += 1
            cover[again + RUN] -= 1
            fresh = np.concatenate(([0], np.cumsum(np.cumsum(cover)[: len(found)] == 0)))
            at = np.concatenate(([0], np.cumsum(size)))
            kept = [x for x, a, b in zip(text.split("\n"), at[:-1], at[1:]) if fresh[b] > fresh[a]]
            texts.append(article if article is not None else "\n".join(kept) or text)
            template.append(len(found) - int(fresh[-1]))
        return pa.table(
            {"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string()), "n_template": pa.array(template, pa.int64())}
        )

    totals = count_keys(blocks_of(dealt.where("split"), "url").drop("article"), buckets, keys_of)
    kind = rows.schema["page_id"].dataType.simpleString()
    return with_totals(blocks_of(dealt, "page_id", "url"), totals, finish, f"page_id {kind}, url string, text string, n_template long")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    texts = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_template")
