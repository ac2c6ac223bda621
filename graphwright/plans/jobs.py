"""Batch jobs with input and output folders, runnable from the command line.

    python -m graphwright.plans.jobs degrees IN OUT_OUT OUT_IN
    python -m graphwright.plans.jobs pagerank LINKS TITLES OUT --taxed

Inputs are folders of text files (``--format text``, the default) or Parquet
line tables (``--format parquet``). Outputs are unquoted text. Each job
returns a small summary dict, also printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.operators import motifs, paths, profile, ranking
from graphwright.sources.edges import parse_edges, split_edge_lines
from graphwright.sources.lines import read_line_table, read_text_lines, read_title_table
from graphwright.sources.links import parse_links, split_link_lines
from graphwright.sources.records import DISTANCE_SCHEMA, WEDGE_SCHEMA, read_records, write_records, write_value
from graphwright.sources.titles import number_titles, read_title_files


def load_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    return read_text_lines(spark, path) if fmt == "text" else read_line_table(spark, path)


def load_titles(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    raw = read_title_files(spark, path) if fmt == "text" else read_title_table(spark, path)
    return number_titles(raw)


def _tolerant_edges(lines: DataFrame, quarantine: str | None = None) -> tuple[DataFrame, int]:
    edges, bad = split_edge_lines(lines)
    skipped = bad.count()
    if quarantine:
        bad.write.mode("error").parquet(quarantine)
    return edges.select("src", "dst"), skipped


def count_lines_job(spark, src: str, out: str, fmt: str = "text") -> dict:
    """Write the number of lines (every line counts) as one line of text."""
    result = profile.count_lines(load_lines(spark, src, fmt))
    write_value(result, out)
    return {"edges": result.first()[0]}


def count_tokens_job(spark, src: str, out: str, fmt: str = "text") -> dict:
    """Write the number of distinct tokens as one line of text."""
    result = profile.count_distinct_tokens(load_lines(spark, src, fmt))
    write_value(result, out)
    return {"nodes": result.first()[0]}


def counts_by_file_job(spark, src: str, out_files: str, out_vertices: str, fmt: str = "text") -> dict:
    """Write per-file line counts, and the distinct vertex count to a second output."""
    lines = load_lines(spark, src, fmt)
    write_records(profile.count_lines_by_file(lines), out_files)
    edges, skipped = _tolerant_edges(lines)
    vertices = profile.count_vertices(edges)
    write_value(vertices, out_vertices)
    return {"vertices": vertices.first()[0], "malformed": skipped}


def degrees_job(spark, src: str, out_degrees: str, in_degrees: str, fmt: str = "text") -> dict:
    """Write the out-degree and in-degree rankings as ordered ``id<TAB>degree`` lines."""
    edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
    for degrees, out in ((profile.out_degrees(edges), out_degrees), (profile.in_degrees(edges), in_degrees)):
        profile.write_degree_ranking(degrees, out)
    return {"malformed": skipped}


def friends_job(spark, src: str, out: str, fmt: str = "text") -> dict:
    """Write the friend pairs sorted by a, then b, as ``a<TAB>b`` lines in ordered part files."""
    edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
    pairs = profile.friend_pairs(edges).orderBy("a", "b")
    write_records(pairs, out)
    return {"malformed": skipped}


def parse_edges_job(spark, src: str, out: str, quarantine: str | None = None, fmt: str = "text") -> dict:
    """Write the edge table as Parquet; fail on a malformed line unless quarantining."""
    lines = load_lines(spark, src, fmt)
    if quarantine is None:
        parse_edges(lines, "raise").write.mode("error").parquet(out)
        return {"malformed": 0}
    edges, bad = split_edge_lines(lines)
    edges.write.mode("error").parquet(out)
    bad.write.mode("error").parquet(quarantine)
    return {"malformed": spark.read.parquet(quarantine).count()}


def parse_links_job(spark, src: str, out: str, quarantine: str | None = None, fmt: str = "text") -> dict:
    """Write the parsed links as Parquet; fail on a malformed line unless quarantining."""
    lines = load_lines(spark, src, fmt)
    if quarantine is None:
        parse_links(lines, "raise").write.mode("error").parquet(out)
        return {"malformed": 0}
    links, bad = split_link_lines(lines)
    links.write.mode("error").parquet(out)
    bad.write.mode("error").parquet(quarantine)
    return {"malformed": spark.read.parquet(quarantine).count()}


def symmetrize_job(spark, src: str, out: str, fmt: str = "text") -> dict:
    """Write both directions of every edge as ``src<TAB>dst<TAB>1`` records."""
    edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
    write_records(paths.symmetrize(edges), out)
    return {"malformed": skipped}


def distances_job(
    spark, src: str, out_pairs: str, out_histogram: str, max_hops: int = 8, state: str | None = None, fmt: str = "text"
) -> dict:
    """Write all-pairs distances and their histogram; ``state`` makes rounds resumable.

    The output has a line for each pair of connected vertices within the limit,
    so this is for small graphs.
    """
    edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
    pairs = paths.shortest_paths(edges, max_hops, state)
    write_records(pairs, out_pairs)
    written = read_records(spark, out_pairs, DISTANCE_SCHEMA)
    hist = paths.path_length_histogram(written)
    write_records(hist.coalesce(1), out_histogram)
    return {"malformed": skipped, "histogram": [tuple(r) for r in hist.collect()]}


def wedges_job(spark, src: str, out: str, fmt: str = "text") -> dict:
    """Write every wedge as ``a<TAB>center<TAB>b`` records for the triangle job."""
    edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
    write_records(motifs.wedges(edges), out)
    return {"malformed": skipped}


def triangles_job(spark, src: str, out: str, from_wedges: bool = False, fmt: str = "text") -> dict:
    """Write each triangle once as an ``a-b-c`` line, from edges or saved wedges."""
    if from_wedges:
        tri = motifs.triangles_from_wedges(read_records(spark, src, WEDGE_SCHEMA))
        skipped = 0
    else:
        edges, skipped = _tolerant_edges(load_lines(spark, src, fmt))
        tri = motifs.triangles(edges)
    write_records(tri, out, sep="-")
    return {"malformed": skipped}


def pagerank_job(
    spark,
    links_src: str,
    titles_src: str,
    out: str,
    taxed: bool = False,
    beta: float = 0.85,
    iterations: int = 25,
    state: str | None = None,
    fmt: str = "text",
) -> dict:
    """Write one ordered ``(id,(rank,title))`` file; the taxed run appends ``_taxation``."""
    links, bad = split_link_lines(load_lines(spark, links_src, fmt))
    ranks = ranking.pagerank_rounds(links, iterations, beta if taxed else None, state_dir=state)
    ranked = ranking.rank_titled(ranking.attach_titles(ranks, load_titles(spark, titles_src, fmt)))
    target = ranking.write_ranking(ranked, out, "_taxation" if taxed else "")
    return {"output": target, "malformed": bad.count()}


def link_bomb_job(
    spark,
    links_src: str,
    titles_src: str,
    out: str,
    target: str,
    keyword: str,
    keep_title: str,
    iterations: int = 25,
    fmt: str = "text",
) -> dict:
    """Write the ordered link-bomb ranking of keyword and kept-title pages."""
    links = parse_links(load_lines(spark, links_src, fmt), "drop")
    ranked = ranking.link_bomb(links, load_titles(spark, titles_src, fmt), target, keyword, keep_title, iterations)
    return {"output": ranking.write_ranking(ranked, out)}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="graphwright.plans.jobs", description=__doc__)
    p.add_argument("--format", default="text", choices=["text", "parquet"])
    sub = p.add_subparsers(dest="job", required=True)
    for name, args in {
        "count-lines": ["src", "out"],
        "count-tokens": ["src", "out"],
        "counts-by-file": ["src", "out_files", "out_vertices"],
        "degrees": ["src", "out_degrees", "in_degrees"],
        "friends": ["src", "out"],
        "symmetrize": ["src", "out"],
        "wedges": ["src", "out"],
    }.items():
        s = sub.add_parser(name)
        for a in args:
            s.add_argument(a)
    s = sub.add_parser("parse-edges")
    s.add_argument("src"), s.add_argument("out"), s.add_argument("--quarantine")
    s = sub.add_parser("parse-links")
    s.add_argument("src"), s.add_argument("out"), s.add_argument("--quarantine")
    s = sub.add_parser("distances")
    s.add_argument("src"), s.add_argument("out_pairs"), s.add_argument("out_histogram")
    s.add_argument("--max-hops", type=int, default=8), s.add_argument("--state")
    s = sub.add_parser("triangles")
    s.add_argument("src"), s.add_argument("out"), s.add_argument("--from-wedges", action="store_true")
    s = sub.add_parser("pagerank")
    s.add_argument("links"), s.add_argument("titles"), s.add_argument("out")
    s.add_argument("--taxed", action="store_true"), s.add_argument("--beta", type=float, default=0.85)
    s.add_argument("--iterations", type=int, default=25), s.add_argument("--state")
    s = sub.add_parser("link-bomb")
    s.add_argument("links"), s.add_argument("titles"), s.add_argument("out")
    s.add_argument("--target", required=True), s.add_argument("--keyword", required=True)
    s.add_argument("--keep-title", required=True), s.add_argument("--iterations", type=int, default=25)
    return p


def run(spark: SparkSession, argv: list[str]) -> dict:
    a = _parser().parse_args(argv)
    f = a.format
    job = a.job
    if job == "count-lines":
        return count_lines_job(spark, a.src, a.out, f)
    if job == "count-tokens":
        return count_tokens_job(spark, a.src, a.out, f)
    if job == "counts-by-file":
        return counts_by_file_job(spark, a.src, a.out_files, a.out_vertices, f)
    if job == "degrees":
        return degrees_job(spark, a.src, a.out_degrees, a.in_degrees, f)
    if job == "friends":
        return friends_job(spark, a.src, a.out, f)
    if job == "symmetrize":
        return symmetrize_job(spark, a.src, a.out, f)
    if job == "wedges":
        return wedges_job(spark, a.src, a.out, f)
    if job == "parse-edges":
        return parse_edges_job(spark, a.src, a.out, a.quarantine, f)
    if job == "parse-links":
        return parse_links_job(spark, a.src, a.out, a.quarantine, f)
    if job == "distances":
        return distances_job(spark, a.src, a.out_pairs, a.out_histogram, a.max_hops, a.state, f)
    if job == "triangles":
        return triangles_job(spark, a.src, a.out, a.from_wedges, f)
    if job == "pagerank":
        return pagerank_job(spark, a.links, a.titles, a.out, a.taxed, a.beta, a.iterations, a.state, f)
    if job == "link-bomb":
        return link_bomb_job(spark, a.links, a.titles, a.out, a.target, a.keyword, a.keep_title, a.iterations, f)
    raise ValueError(job)


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("graphwright").getOrCreate()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv), default=str))


if __name__ == "__main__":
    main()
