"""Daily summaries, frequent patterns, fixed samples and as-of joins against plain Python, on
requests and sequences made up for the tests."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import brute
from conftest import rows
from seqstats.operators import asof, sampling, series, summaries

START = dt.datetime(2026, 1, 1)


def test_page_reach_counts_clients_over_runs_of_days(spark):
    rng = random.Random(3)
    asked = [("/a", 0, f"h{i}") for i in range(3000)] + [("/a", 5, f"h{i}") for i in range(1500, 4500)]
    asked += [(rng.choice("bcd"), rng.choice([0, 1, 2, 9, 40]), f"h{rng.randrange(9)}") for _ in range(60)]
    requests = spark.createDataFrame([(p, START + dt.timedelta(days=d, hours=7), h) for p, d, h in asked],
                                     "path string, event_time timestamp_ntz, host string")
    # Summarised in two parts, as if the second had arrived later.
    odd = requests.host.endswith("1")
    stored = summaries.page_days(requests.filter(odd)).union(summaries.page_days(requests.filter(~odd)))
    found = {(r[0], (r[1] - START.date()).days): r[2:] for r in rows(summaries.page_reach(stored))}
    last = max(d for _, d, _ in asked)
    assert set(found) == {(p, day) for p, d, _ in asked for day in range(d, min(last, d + 27) + 1)}
    for (path, day), counts in found.items():
        for n, count in zip((1, 7, 28), counts):
            exact = len({h for p, d, h in asked if p == path and day - n < d <= day})
            assert abs(count - exact) <= (0.05 * exact if exact > 20 else 0)
    assert rows(summaries.page_reach(stored.limit(0))) == []


def test_size_percentiles_are_sizes_of_the_right_rank(spark):
    rng = random.Random(4)
    sizes = {"a": [rng.randrange(10**12) for _ in range(20_000)], "b": [0, 0, 5], "c": [7] * 3000 + [2**63 - 1]}
    entries = spark.createDataFrame([(h, START + dt.timedelta(days=i % 9), s) for h, v in sizes.items() for i, s in enumerate(v)],
                                    "host string, received_at timestamp_ntz, size long")
    shares = {"p50": 0.5, "p99": 0.99}
    found = rows(summaries.size_percentiles(summaries.size_days(entries), shares))
    assert {r[0]: r[1] for r in found} == {h: len(v) for h, v in sizes.items()}
    for host, n, *values in found:
        for share, value in zip(shares.values(), values):
            assert value in sizes[host]
            assert sum(s < value for s in sizes[host]) <= (share + 0.01) * n
            assert sum(s <= value for s in sizes[host]) >= (share - 0.01) * n


def test_fixed_sample_is_even_and_reproducible(spark):
    df = spark.range(6000).selectExpr("id", "if(id < 30, 'few', if(id % 3 = 0, null, 'many')) AS label")
    found = rows(sampling.fixed_sample(df, ["label"], 100, ["id"]))
    assert Counter(r[1] for r in found) == {"few": 30, None: 100, "many": 100} and len(set(found)) == 230
    assert 25 <= sum(r[0] < 3000 for r in found if r[1] == "many") <= 75
    assert sorted(found, key=str) == sorted(rows(sampling.fixed_sample(df.repartition(7), ["label"], 100, ["id"])), key=str)
    assert set(found) != set(rows(sampling.fixed_sample(df, ["label"], 100, ["id"], seed=1)))


def test_latest_earlier_state(spark):
    rng = random.Random(7)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    asked = [(i, rng.choice(["a", "b", "c", None]), at(rng.randrange(900))) for i in range(300)]
    known = [(k, at(m), m) for k in ("a", "b", "d") for m in rng.sample(range(100, 800), 12)]
    found = asof.latest_earlier(spark.createDataFrame(asked, "id long, host string, time timestamp_ntz"),
                                spark.createDataFrame(known, "host string, since timestamp_ntz, value long"), "host", "time", "since")
    expected = {(i, max((m for k, s, m in known if k == host and s <= time), default=None)) for i, host, time in asked}
    assert set(rows(found.select("id", "state.value"))) == expected and found.count() == len(asked)


def test_forecasts_beat_last_year_and_ignore_held_out_readings(spark):
    rng = random.Random(9)
    season = [10, 6, 3, 8]
    readings = {(f"m{f}", 2000 + t // 4, f"Q{t % 4 + 1}"): season[t % 4] * rng.gauss(1, 0.1)
                for f in range(200) for t in range(40) if t % 11}
    readings |= {("new", 2009, "Q4"): 5.0, ("odd", 1, "Q1"): 4.0, ("odd", 9999, "Q2"): float("nan")}
    table = lambda r: spark.createDataFrame([(*k, v) for k, v in r.items()], "file_name string, year int, quarter string, mean double")
    found = {tuple(r[:3]): r[3:] for r in rows(series.forecast(table(readings)))}
    assert len(found) == 200 * 8 + 4 + 8 and all(math.isfinite(f) for f, _ in found.values())
    assert {k[1:] for k in found if k[0] == "new"} == {(2010, f"Q{q}") for q in range(1, 5)}
    errors = [(abs(f - a) / a, abs(readings[k[0], k[1] - 1, k[2]] - a) / a) for k, (f, a) in found.items()
              if a and a > 0 and (k[0], k[1] - 1, k[2]) in readings]
    assert len(errors) > 500 and statistics.median(e for e, _ in errors) < statistics.median(e for _, e in errors)
    changed = {k: v * 3 if k[1] == 2009 else v for k, v in readings.items()}
    again = {tuple(r[:3]): r[3] for r in rows(series.forecast(table(changed)))}
    assert all(again[k] == f for k, (f, _) in found.items() if k[1] == 2009)
