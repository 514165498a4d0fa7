"""Series are made up for the tests."""

import math
import random

import numpy as np
import pytest

from tidepool.plans.trends import TrendStore

SCHEMA = "key string, values array<double>"


def judged_by_reading_all(values, ahead):
    for p in range(1, len(values)):
        seen = values[: p + 1]
        if any(v is None or not math.isfinite(v) for v in seen):
            yield p, None, None, None
            continue
        x, y = np.arange(p), np.array(seen[:p])
        slope, start = np.polyfit(x, y, 1) if p > 1 else (0.0, y[0])
        deviation, prediction, noise = (y - (start + slope * x)).std(), start + slope * (p + ahead), 1e-6 * max(map(abs, seen))
        strays = abs(seen[p] - prediction) > 3 * deviation + noise
        yield p, *(0.0 if abs(v) < noise else v for v in (deviation, prediction)), bool(strays)


@pytest.mark.parametrize("ahead, cuts", [(1, [(0, 40)]), (0, [(0, 1), (1, 2), (2, 17), (17, 40)])])
def test_any_split_of_a_series_gives_the_result_of_the_whole(spark, scratch, ahead, cuts):
    rng = random.Random(3)
    series = {f"s{i}": [1e6 * (i % 2) + i * x + rng.gauss(0, 2) + 50 * (rng.random() < 0.05) for x in range(rng.randint(0, 40))] for i in range(20)}
    series |= {"flat": [7.3] * 9, "null": [1.0, 2.0, None, 4.0], "first": [None, 1.0, 2.0], "nan": [1.0, math.nan, 2.0], "inf": [math.inf, 1.0, 1.0]}
    store = TrendStore(spark, f"{scratch}/store").create()
    for low, high in cuts:
        store.load(spark.createDataFrame([*((k, v[low:high]) for k, v in series.items()), ("none", None)], SCHEMA), ahead)
    found = {(r.key, r.position): (r.deviation, r.prediction, r.is_outlier) for r in store.judged().collect()}
    wanted = {(k, p): judged for k, v in series.items() for p, *judged in judged_by_reading_all(v, ahead)}
    assert found.keys() == wanted.keys()
    for key, (deviation, prediction, strays) in wanted.items():
        assert found[key][2] == strays, key
        if strays is not None:
            assert found[key][:2] == pytest.approx((deviation, prediction), rel=1e-6, abs=1e-2 if abs(prediction) > 1e5 else 1e-5), key
