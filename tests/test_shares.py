from collections import defaultdict
from random import Random

import pytest

from tokenlake.operators.shares import fewest_above

PERCENTS = [4, 10, 50, 99]


def by_hand(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    out = []
    for key, values in groups.items():
        for percent in PERCENTS:
            total, taken, n = sum(values), 0, 0
            for v in sorted(values, reverse=True):
                taken, n = taken + v, n + 1
                if 100 * taken > percent * total:
                    break
            out.append((key, percent, str(total), len(values), n))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_fewest_above_equals_taking_the_largest_first(spark, seed):
    draw = Random(seed)
    sizes = {"alone": 1, "equal": 300, "wide": 200, "close": 200, "small": 40}
    value = {
        "alone": lambda: 2**256 - 1,
        "equal": lambda: 10**40,
        "wide": lambda: draw.randrange(1, 10 ** draw.randrange(1, 77)),
        "close": lambda: 123 * 10**30 + draw.randrange(10**20),
        "small": lambda: draw.randrange(1, 12),
    }
    rows = [(k, value[k]()) for k, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame([(k, str(v)) for k, v in rows], "token string, held string")
    assert sorted(map(tuple, fewest_above(df, ["token"], "held", PERCENTS).collect())) == by_hand(rows)
