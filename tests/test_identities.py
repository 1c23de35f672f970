"""Identifiers are joined up exactly as far as rows link them."""

import random

import pytest

from staffwise.operators.groups import smallest_linked
from staffwise.plans import identities
from staffwise.sources.tables import read_table


def by_hand(pairs):
    """Follow every link until nothing changes."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in pairs:
        low, high = sorted([top(a), top(b)])
        up[high] = low
    return {x: top(x) for x in list(up)}


def test_chains_hubs_and_rings(spark):
    rng = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    hub = [("hub", f"h{i}") for i in range(200)]
    rest = [(f"r{rng.randint(0, 90)}", f"r{rng.randint(0, 90)}") for _ in range(60)]
    links = chain + hub + rest + [("x", "x")]
    rng.shuffle(links)
    got = {r.node: r.label for r in smallest_linked(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == by_hand(links)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_every_identifier_gets_its_person(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pairs, sources = [], {}
    for table, columns in identities.IDENTIFIERS.items():
        for row in read_table(spark, data_dir, table).select(*columns.values()).distinct().collect():
            values = [(identities.KINDS.index(k), str(v).strip().lower()) for k, v in zip(columns, row, strict=True) if v is not None and str(v).strip()]
            for v in values:
                sources.setdefault(v, set()).add(table)
                pairs.append((values[0], v))
    person = by_hand(pairs)
    numbers = {}
    for (kind, _), p in person.items():
        numbers[p] = numbers.get(p, 0) + (kind == 0)

    def name(node):
        return f"{identities.KINDS[node[0]]}:{node[1]}"

    want = {name(v): (name(p), sorted(sources[v]), numbers[p]) for v, p in person.items()}
    rows = identities.person_identity_map(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {f"{r.kind}:{r.identifier}": (r.person_key, r.sources, r.numbers) for r in rows} == want
