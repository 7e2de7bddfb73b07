"""Purchase sequences against SQL for pairs, and against every possible sequence on small made-up histories."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from martlake.operators import sequences
from martlake.plans import dashboards as jobs
from tests.conftest import data_dirs, rows, sql_rows
from tests.test_star import star_duck


@pytest.mark.parametrize("folder", data_dirs())
def test_pairs_match_sql(spark, folder):
    _, expected = sql_rows(star_duck(folder), sequences.CATEGORY_PAIRS_SQL)
    found = jobs.purchase_sequences(spark, folder).collect()
    pairs = [(r.sequence[0][0], r.sequence[1][0], r.persons, r.follow_share) for r in found if [len(s) for s in r.sequence] == [1, 1]]
    assert expected and rows(pairs) == rows(expected)


def test_all_sequences_of_small_histories(spark):
    r = random.Random(4)
    histories = [[sorted(r.sample("abcd", r.randint(1, 3))) for _ in range(r.randint(1, 4))] for _ in range(40)]
    count = Counter()
    for history in histories:
        # every choice of days, and of categories on each of them
        parts = [[c for n in range(1, len(day) + 1) for c in combinations(day, n)] for day in history]
        count.update({s for n in range(1, len(parts) + 1) for days in combinations(parts, n) for s in product(*days) if sum(map(len, s)) <= 4})
    steps = spark.createDataFrame([(str(n), h) for n, h in enumerate(histories)], "person string, sequence array<array<string>>")
    got = {tuple(map(tuple, r.sequence)): (r.persons, r.follow_share) for r in sequences.purchase_sequences(steps, 0.1, 4).collect()}
    assert got == {s: (n, pytest.approx(n / count[s[:-1]])) for s, n in count.items() if n >= 4 and len(s) > 1} and len(got) > 50
    assert sequences.purchase_sequences(steps.limit(0)).isEmpty()
