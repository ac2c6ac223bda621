"""Mass-conserving PageRank, ranking text, readers by path, reachable distances."""

import numpy as np
import pytest
from conftest import edges_df

from graphwright.operators import paths
from graphwright.plans import ranking_reports


def power_iteration(spec, damping=0.85, rounds=25):
    rows = [(s, t.split()) for s, t in (p.split(": ") for p in spec.split(" / "))]
    ids = sorted({s for s, _ in rows} | {t for _, ts in rows for t in ts})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for s, ts in rows:
        for t in ts:
            m[index[t], index[s]] += 1
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        spread = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - damping) / n + damping * (spread + dangling / n)
    return dict(zip(ids, r))


def test_ranking_text_reads_back(spark, tiny_dir):
    ranked = {r["position"]: r for r in ranking_reports.titled_pagerank_taxed(spark, tiny_dir).collect()}
    for row in ranking_reports.ranking_text_lines(spark, tiny_dir).collect():
        src = ranked[row["position"]]
        head = f"({src['id']},("
        assert row["line"].startswith(head) and row["line"].endswith(f",{src['title']}))")
        rank_text = row["line"][len(head):].split(",", 1)[0]
        assert float(rank_text) == pytest.approx(src["rank"], rel=1e-9)


def test_reachable_distances_have_no_limit(spark):
    chain = edges_df(spark, " / ".join(f"{i} {i + 1}" for i in range(1, 16)))
    hist = [tuple(r) for r in paths.path_length_histogram(paths.shortest_paths(chain, None)).collect()]
    assert hist == [(h, 16 - h) for h in range(1, 16)]


class Stop(Exception):
    pass
