"""Town merge chains resolve fully, checked against walking each chain in Python."""

from __future__ import annotations

import datetime as dt
import random

from exposure_stats.operators.merges import remap_towns, resolve_town_merges


def _walk(links, start):
    target, hops, date = links[start]
    while target in links:
        target, step_date = links[target][0], links[target][2]
        hops += 1
        date = step_date
    return target, hops, date


def test_long_and_branching_chains(spark):
    # Made-up merges: one chain of 37 links, side branches joining it, and short chains.
    rng = random.Random(5)
    links = {}
    for i in range(37):
        links[1000 + i] = (1000 + i + 1, 1, dt.date(1990, 1, 1) + dt.timedelta(days=i))
    for j in range(20):
        links[5000 + j] = (1000 + rng.randrange(37), 1, dt.date(2000, 1, 1) + dt.timedelta(days=j))
    for k in range(10):
        links[7000 + k] = (8000 + k, 1, dt.date(2010, 1, 1))
    rows = [(old, new, date) for old, (new, _, date) in links.items()]
    merges = spark.createDataFrame(rows, "old_town_id bigint, new_town_id bigint, merge_date date")
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_town_merges(merges).collect()}
    assert got == {old: _walk(links, old) for old in links}
    assert got[1000] == (1037, 37, dt.date(1990, 2, 6))


def test_remap_keeps_unmerged_and_null_towns(spark):
    merges = spark.createDataFrame(
        [(1, 2, dt.date(2000, 1, 1)), (2, 3, dt.date(2001, 1, 1))],
        "old_town_id bigint, new_town_id bigint, merge_date date",
    )
    readings = spark.createDataFrame([(1, 10), (2, 11), (4, 12), (None, 13)], "town_id bigint, x int")
    remapped = {r["x"]: r["town_id"] for r in remap_towns(readings, resolve_town_merges(merges)).collect()}
    assert remapped == {10: 3, 11: 3, 12: 4, 13: None}
