"""Communities: modularity close to that of a sequential search, connected members, odd graphs."""

import random

from conftest import edges_df

from graphwright.operators.communities import communities


def modularity(ties, group):
    inside, degree = {}, {}
    for a, b in ties:
        inside[group[a]] = inside.get(group[a], 0) + (group[a] == group[b])
        for x in (a, b):
            degree[group[x]] = degree.get(group[x], 0) + 1
    return sum(inside.get(c, 0) / len(ties) - (d / 2 / len(ties)) ** 2 for c, d in degree.items())


def one_by_one(ties):
    """Moves one vertex after the other, then whole groups, while modularity rises."""
    weight = {}
    for a, b in ties:
        weight[a, b] = weight[b, a] = 1
    names, m2 = {x: x for t in ties for x in t}, 2 * len(ties)
    while True:
        near, degree = {}, {}
        for (a, b), w in weight.items():
            near.setdefault(a, {})[b] = w
            degree[a] = degree.get(a, 0) + w
        group, total, any_move = {x: x for x in near}, dict(degree), True
        while any_move:
            any_move = False
            for x in sorted(near):
                tied = {group[x]: 0}
                for y, w in near[x].items():
                    if y != x:
                        tied[group[y]] = tied.get(group[y], 0) + w
                total[group[x]] -= degree[x]
                best = max(tied, key=lambda c: (tied[c] - degree[x] * total[c] / m2, c == group[x]))
                any_move |= best != group[x]
                group[x] = best
                total[best] += degree[x]
        names = {x: group[c] for x, c in names.items()}
        smaller = {}
        for (a, b), w in weight.items():
            smaller[group[a], group[b]] = smaller.get((group[a], group[b]), 0) + w
        if len({a for a, _ in smaller}) == len(near):
            return names
        weight = smaller


def connected(ties, members):
    near = {x: set() for x in members}
    for a, b in ties:
        if a in near and b in near:
            near[a].add(b), near[b].add(a)
    seen, todo = {members[0]}, [members[0]]
    while todo:
        new = near[todo.pop()] - seen
        seen |= new
        todo += new
    return len(seen) == len(members)


def test_modularity_is_close_to_a_sequential_search(spark):
    rng = random.Random(12)
    pairs = set()
    for _ in range(1600):
        a = rng.randrange(240)
        b = a // 12 * 12 + rng.randrange(12) if rng.random() < 0.7 else min(int(rng.expovariate(0.02)), 239)
        pairs.add((str(min(a, b)), str(max(a, b))))
    ties = sorted(p for p in pairs if p[0] != p[1])
    rows = communities(spark.createDataFrame([*pairs, *((b, a) for a, b in ties[:90])], "src string, dst string")).collect()
    group, members = {r.id: r.community for r in rows}, {}
    for r in rows:
        members.setdefault(r.community, []).append(r.id)
    assert all(min(m) == c and connected(ties, m) for c, m in members.items())
    assert all(r.vertices == len(members[r.community]) for r in rows)
    assert modularity(ties, group) >= 0.93 * modularity(ties, one_by_one(ties))


def test_cliques_loops_and_empty_tables(spark):
    found = communities(edges_df(spark, "1 2 / 2 3 / 3 1 / 3 4 / 4 5 / 5 6 / 6 4 / 9 9")).collect()
    assert {r.id: (r.community, r.vertices) for r in found} == {**{k: ("1", 3) for k in "123"}, **{k: ("4", 3) for k in "456"}, "9": ("9", 1)}
    assert communities(edges_df(spark, "1 2").limit(0)).count() == 0
