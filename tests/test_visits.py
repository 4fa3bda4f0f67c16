"""Visits rebuilt from late events, shared paths and source contributions, on rows that the tests make up."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import visits as V
from tessera.plans.visits import REBUILT_VISITS_SQL
from tessera.sources import read_table
from tessera.streaming import jobs
from tests.compare import assert_same_rows, duck_rows

START = datetime(2024, 3, 1)


def test_late_events_join_visits(spark, scratch):
    # Made-up events in minutes; the second delivery fills the gap between two visits and repeats an event.
    def land(name, rows):
        events = spark.createDataFrame([(i, 7, START + timedelta(minutes=m), t) for i, m, t in rows], "event_id long, user_id long, at timestamp, event_type string")
        events.withColumn("event_date", F.col("at").cast("timestamp_ntz")).drop("at").coalesce(1).write.parquet(f"{scratch}/in/{name}")

    run = lambda: sorted((r.visit_start - START, r.events, r.furthest_step) for r in jobs.rebuilt_visits_of(spark, f"{scratch}/in/*", f"{scratch}/job").collect())
    minutes = lambda m: timedelta(minutes=m)
    land("a", [(1, 0, "page_view"), (2, 29, "add_to_cart"), (3, 59, "search"), (4, 120, "product_view")])
    assert run() == [(minutes(0), 2, 4), (minutes(59), 1, 0), (minutes(120), 1, 2)]
    land("b", [(5, 40, "checkout_start"), (2, 29, "add_to_cart")])
    assert run() == run() == [(minutes(0), 4, 5), (minutes(120), 1, 2)]


def test_visits_of_a_table_equal_those_of_its_stream(spark, odd):
    found = V.visits_from_events(read_table(spark, odd, "shop_events"), jobs.VISIT_STEPS)
    assert_same_rows(found.collect(), duck_rows(odd, REBUILT_VISITS_SQL, found.columns), 2)


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_frequent_paths_equal_brute_force(spark, scratch, share):
    rng = random.Random(3)
    events = [(s, rng.randint(1, 6), rng.choice("abcg")) for s in range(100) for _ in range(rng.randint(1, 6))]
    follows = {s: set() for s, _, _ in events}
    for s, found in follows.items():
        mine = sorted({(at, e) for x, at, e in events if x == s})
        for k in range(1, len(mine) + 1):
            found |= {tuple(e for _, e in part) for part in itertools.combinations(mine, k) if all(a[0] < b[0] for a, b in itertools.pairwise(part))}
    counts = Counter(path for found in follows.values() for path in found)
    expected = {" > ".join(p): (len(p), n, counts[(*p, "g")]) for p, n in counts.items() if len(p) > 1 and n >= share * 100}
    rows = spark.createDataFrame([*events, *events[:20], (None, 1, "a")], "session_id long, event_index int, event_type string")
    found = V.frequent_paths(rows, share, "g", "test_paths").collect()
    assert {r.path: (r.steps, r.sessions, r.checkouts) for r in found} == expected
    assert all(r.share == r.sessions / 100 and r.checkout_rate == r.checkouts / r.sessions for r in found)


def test_rare_types_are_dropped_from_what_follows_a_path(spark, scratch):
    # Made-up sessions that differ only in a type that no other has; one has no index for its first event, one no type at all.
    events = [e for s in range(50) for e in ((s, 1 if s else None, "a"), (s, 2, f"only {s}"), (s, 3, "b"), (s, 4, "g" if s < 2 else None))] + [(50, 1, None)]
    rows = spark.createDataFrame(events + events[:9], "session_id long, event_index int, event_type string")
    found = V.frequent_paths(rows, 0.5, "g", "test_paths").collect()
    assert [tuple(r) for r in found] == [("a > b", 2, 50, 50 / 51, 2, 2 / 50)]
    step = spark.read.parquet(f"{scratch}/test_paths/step_1").where(F.element_at("path", -1) == "a").collect()
    assert sorted((r.rest, r.n) for r in step) == [([["b"]], 48), ([["b"], ["g"]], 2)]
    assert V.frequent_paths(rows.limit(0), 0.5, "g", "test_no_paths").count() == 0


def test_contributions_equal_chains_without_the_source(spark):
    rng = random.Random(4)
    visits = [(i, rng.randrange(60), START + timedelta(hours=rng.randrange(90)), rng.choice(["a", "b", None])) for i in range(400)]
    bought = [(i, rng.randrange(70), START + timedelta(hours=rng.randrange(90)), 10.0) for i in range(80)]
    steps, reached = Counter(), 0
    for user in range(70):
        mine = sorted([(t, 0, i, s) for i, u, t, s in visits if u == user] + [(t, 1, i, None) for i, u, t, _ in bought if u == user], key=lambda r: r[:3])
        state, seen = "start", False
        for _, is_order, _, source in mine:
            seen |= not is_order
            reached += is_order and seen
            if is_order and state != "start":
                steps[state, "order"] += 1
            if not is_order:
                steps[state, (source,)] += 1
            state = "start" if is_order else (source,)
        if state != "start":
            steps[state, "none"] += 1

    def chance(removed):
        """Chance of an order from the start, by repeated steps."""
        states = ["start", ("a",), ("b",), (None,)]
        value = dict.fromkeys([*states, "none"], 0.0) | {"order": 1.0}
        for _ in range(2000):
            for a in states:
                total = sum(n for (x, _), n in steps.items() if x == a)
                value[a] = sum(n / total * value[b] for (x, b), n in steps.items() if x == a and b != removed)
        return value["start"]

    effects = {s: 1 - chance((s,)) / chance("nothing") for s in ("a", "b", None)}
    ntz = lambda rows, names, at: spark.createDataFrame(rows, names).withColumn(at, F.col(at).cast("timestamp_ntz"))
    sessions = ntz(visits, "session_id long, user_id long, session_start timestamp, utm_source string", "session_start")
    orders = ntz(bought, "order_id long, user_id long, order_date timestamp, total_price double", "order_date")
    found = {r.utm_source: r for r in V.source_contribution(orders, sessions).collect()}
    assert {s: pytest.approx(e) for s, e in effects.items()} == {s: r.removal_effect for s, r in found.items()}
    assert sum(r.orders for r in found.values()) == pytest.approx(reached) and sum(r.revenue for r in found.values()) == pytest.approx(10 * reached)
    none = V.source_contribution(orders.limit(0), sessions).collect()
    assert len(none) == 3 and all((r.removal_effect, r.share, r.orders, r.revenue) == (None, None, 0, 0) for r in none)


def test_removal_effects_of_a_chain():
    steps = [(("start", None), ("source", "a"), 3), (("start", None), ("source", "b"), 1), (("source", "a"), ("order", None), 1),
             (("source", "a"), ("none", None), 2), (("source", "b"), ("source", "a"), 1)]
    assert V.removal_effects(steps) == pytest.approx({"a": 1.0, "b": 0.25})
    assert V.removal_effects(steps[:2]) is None
