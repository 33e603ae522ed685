import random

from tessera.operators.intervals import interval_join


def test_interval_join_matches_brute_force_on_sparse_positions(spark):
    # Made-up positions far apart, as ids or timestamps might be.
    rng = random.Random(7)
    bounds = sorted(rng.sample(range(0, 10**15), 40))
    intervals = [("k", a, b) for a, b in zip(bounds[::2], bounds[1::2])]
    rows = [("k", rng.randrange(0, 10**15)) for _ in range(300)]
    rows += [("k", a) for _, a, _ in intervals] + [("k", b - 1) for _, _, b in intervals]
    got = interval_join(spark.createDataFrame(rows, "key string, at bigint"),
                        spark.createDataFrame(intervals, "key string, lo bigint, hi bigint"),
                        ["key"], "at", "lo", "hi").collect()
    want = sorted((k, at, lo, hi) for k, at in rows for _, lo, hi in intervals if lo <= at < hi)
    assert sorted((r.key, r.at, r.lo, r.hi) for r in got) == want
