"""Link-analysis reports: parsing checks, PageRank variants, the link bomb."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.operators import hubs, ranking, reach
from graphwright.plans import tables
from graphwright.sources.links import malformed_link_lines as _malformed, parse_links

BOMB_TARGET = "77"
KEYWORD = "surfing"
KEPT_TITLE = "Quartz_Lake_State_Park"
ROUNDS = 25
BETA = 0.85


def parse_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid link lines as ``(src, targets)``."""
    return parse_links(tables.link_lines(spark, folder), "drop")


def malformed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid link lines with file name and the failing check."""
    return _malformed(tables.link_lines(spark, folder))


def title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every title line with its page id (line number in file order)."""
    return tables.titles(spark, folder)


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles on two or more lines, with their line count and first id."""
    return (
        tables.titles(spark, folder)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("lines"), F.min(F.col("id").cast("long")).alias("first_id"))
        .where(F.col("lines") > 1)
    )


def titles_matching_keyword(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, keep_title: str = KEPT_TITLE
) -> DataFrame:
    """Pages whose title mentions the keyword or equals the kept title."""
    return ranking.filter_titles(tables.titles(spark, folder), keyword, keep_title).select("id", "title")


def injected_links(spark: SparkSession, folder: str, target: str = BOMB_TARGET) -> DataFrame:
    """Link rows with one more link to the bomb target appended."""
    return ranking.inject_link(tables.links(spark, folder), target)


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 ranks: one row 1/N per valid link row."""
    return ranking.initial_ranks(tables.links(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Shares sent along links in the first round, before summing."""
    links = tables.links(spark, folder)
    return ranking.rank_contributions(links, ranking.initial_ranks(links))


def pagerank_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Untaxed PageRank after 25 rounds."""
    return ranking.pagerank(tables.links(spark, folder), ROUNDS)


def pagerank_taxed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Taxed PageRank (damping 0.85) after 25 rounds."""
    return ranking.pagerank_taxed(tables.links(spark, folder), BETA, ROUNDS)


def titled_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Untaxed ranks with titles, positioned by rank, title, id."""
    ranks = ranking.pagerank(tables.links(spark, folder), ROUNDS)
    return ranking.rank_titled(ranking.attach_titles(ranks, tables.titles(spark, folder)))


def titled_pagerank_taxed(spark: SparkSession, folder: str) -> DataFrame:
    """Taxed ranks with titles, positioned by rank, title, id."""
    ranks = ranking.pagerank_taxed(tables.links(spark, folder), BETA, ROUNDS)
    return ranking.rank_titled(ranking.attach_titles(ranks, tables.titles(spark, folder)))


def ranking_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The taxed titled ranking as ``(id,(rank,title))`` text lines."""
    return ranking.ranking_lines(titled_pagerank_taxed(spark, folder))


def keyword_taxed_ranking(spark: SparkSession, folder: str, keyword: str = KEYWORD) -> DataFrame:
    """Taxed titled ranking restricted to titles mentioning the keyword."""
    ranks = ranking.pagerank_taxed(tables.links(spark, folder), BETA, ROUNDS)
    titled = ranking.attach_titles(ranks, tables.titles(spark, folder))
    return ranking.rank_titled(ranking.filter_titles(titled, keyword))


def link_bomb_report(
    spark: SparkSession,
    folder: str,
    target: str = BOMB_TARGET,
    keyword: str = KEYWORD,
    keep_title: str = KEPT_TITLE,
) -> DataFrame:
    """Ranking of keyword and kept-title pages after every page links to the target."""
    return ranking.link_bomb(
        tables.links(spark, folder), tables.titles(spark, folder), target, keyword, keep_title, ROUNDS
    )


def bomb_position_change(spark: SparkSession, folder: str, target: str = BOMB_TARGET) -> DataFrame:
    """Place and rank of the target in the full ranking before and after injection."""
    links = tables.links(spark, folder)
    titles = tables.titles(spark, folder)
    before = ranking.attach_titles(ranking.pagerank(links, ROUNDS), titles)
    after = ranking.attach_titles(ranking.pagerank(ranking.inject_link(links, target), ROUNDS), titles)
    pb, rb = ranking.position_of(before, target)
    pa, ra = ranking.position_of(after, target)
    return spark.createDataFrame(
        [(target, pb, rb, pa, ra)],
        "id string, position_before bigint, rank_before double, position_after bigint, rank_after double",
    )


def pagerank_round_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked ids and total rank after each round, for both variants."""
    links = tables.links(spark, folder)
    rows = [("untaxed", r, n, t) for r, n, t in ranking.round_totals(links, ROUNDS, None)]
    rows += [("taxed", r, n, t) for r, n, t in ranking.round_totals(links, ROUNDS, BETA)]
    return spark.createDataFrame(rows, "variant string, round int, ranked bigint, total double")


def untitled_ranked_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Taxed-ranked ids with no title line; the titled ranking drops them."""
    ranks = ranking.pagerank_taxed(tables.links(spark, folder), BETA, ROUNDS)
    return ranks.join(tables.titles(spark, folder), "id", "left_anti").select("id", "rank")


def dead_end_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without a link row of their own, with occurrence counts."""
    return ranking.dead_end_targets(tables.links(spark, folder))


def pages_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with a link row that no link row targets, with their titles."""
    return ranking.pages_without_inlinks(tables.links(spark, folder), tables.titles(spark, folder))


def titled_in_link_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Titled pages ranked by the number of other pages linking to them."""
    return ranking.titled_in_link_ranking(tables.links(spark, folder), tables.titles(spark, folder))


def mass_conserving_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook PageRank whose ranks sum to 1 (dead ends and teleport spread)."""
    return ranking.mass_conserving_pagerank(tables.links(spark, folder), BETA, ROUNDS)


def titled_hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Titled pages with their authority (linked from good hubs) and hub (linking to good authorities) scores."""
    scores = hubs.hubs_and_authorities(tables.links(spark, folder), ROUNDS)
    return scores.join(tables.titles(spark, folder), "id").select("id", "title", "authority", "hub")


def link_graph_bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's place relative to the largest strongly connected core: core, in, out or other."""
    return reach.bow_tie(tables.links(spark, folder).select("src", F.explode("targets").alias("dst")))
