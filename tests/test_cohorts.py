"""Weekly retention by registration week, on made-up rows with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

from tessera.operators.cohorts import registration_cohort_retention


def test_registration_cohort_retention_edge_cases(spark):
    d = dt.date
    users = spark.createDataFrame(
        [
            (1, d(2024, 1, 1)),
            (2, d(2024, 1, 1)),
            (3, d(2024, 1, 1)),  # never active: counted in the cohort size only
            (4, d(2024, 1, 15)),
            (4, d(2024, 1, 8)),  # listed twice: the earlier week wins
            (5, None),  # no cohort week: left out
            (None, d(2024, 1, 1)),  # no user: left out
        ],
        "user_id bigint, cohort_week date",
    )
    t = dt.datetime
    events = spark.createDataFrame(
        [
            (1, t(2024, 1, 1, 9)),
            (1, t(2024, 1, 7, 23, 59)),  # same week as the line above: one active week
            (1, t(2024, 1, 8, 0, 0)),
            (2, t(2023, 12, 31, 12)),  # before the cohort week: not counted
            (2, t(2024, 1, 22, 8)),
            (4, t(2024, 1, 9, 10)),
            (5, t(2024, 1, 9, 10)),
            (6, t(2024, 1, 9, 10)),  # unknown user
            (1, None),
        ],
        "user_id bigint, event_date timestamp_ntz",
    )
    got = {
        (r.cohort_week, r.offset): (r.users, r.cohort_size, r.retention)
        for r in registration_cohort_retention(users, events, "event_date").collect()
    }
    assert got == {
        (d(2024, 1, 1), 0): (1, 3, 1 / 3),
        (d(2024, 1, 1), 1): (1, 3, 1 / 3),
        (d(2024, 1, 1), 3): (1, 3, 1 / 3),
        (d(2024, 1, 8), 0): (1, 1, 1.0),
    }
