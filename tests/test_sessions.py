"""Visits from streamed events equal those worked out in plain Python, in whatever order the events arrive."""

import datetime as dt
import random

from pyspark.sql.types import StructType
from martlake.streaming import sessions

START = dt.datetime(2024, 3, 1)


def events(seed, n):
    """Made-up events: a busy user, exact half-hour gaps, repeated deliveries, and rows without user or time."""
    r = random.Random(seed)
    at = lambda: START + dt.timedelta(minutes=r.choice([0, 10, 15, 30, 29.999, 40]) + 30 * r.randrange(60))
    rows = [(i, at(), r.choice([1, 1, 1, 2, 3]), r.choice(["view", "purchase", "Purchase", None])) for i in range(n)]
    return rows + r.choices(rows, k=n // 5) + [(9001, None, 1, "view"), (9002, START, None, "purchase")]


def plain_visits(rows):
    found = []
    for user in {r[2] for r in rows if r[2] is not None}:
        own = sorted((r for r in rows if r[2] == user and r[1] is not None), key=lambda r: r[1])
        runs = [[own[0]]]
        for a, b in zip(own, own[1:]):
            if b[1] - a[1] >= dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(b)
        found += [(user, run[0][1], run[-1][1], len({r[0] for r in run}), len({r[0] for r in run if r[3] == "purchase"})) for run in runs]
    return sorted(found)


def test_visits_of_a_batch(spark):
    rows = events(1, 120)
    assert sorted(map(tuple, sessions.visits(spark.createDataFrame(rows, sessions.EVENTS)).collect())) == plain_visits(rows)
    assert sessions.visits(spark.createDataFrame([], sessions.EVENTS)).isEmpty()
