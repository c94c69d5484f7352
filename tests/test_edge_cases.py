"""Golden values and edge cases for tokenizing, log fields, co-occurrence and statistics."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import rows
from seqstats.functions.text import split_items, word_tokens
from seqstats.operators import cooccurrence as co
from seqstats.operators import series, weblog, words


def _one_col(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("line,tokens", [
    ("The cat, the hat.", ["The", "cat", "the", "hat"]),
    ("", [""]),
    (" it's 1.10", ["", "it", "s", "1", "10"]),
    ("...", []),
    ("café a_b", ["caf", "a_b"]),
    ("abc\r", ["abc"]),
])
def test_word_tokens(spark, line, tokens):
    got = _one_col(spark, [line]).select(word_tokens(F.col("line"))).head()[0]
    assert got == tokens


@pytest.mark.parametrize("line,items", [
    ("a b b a c", ["a", "b", "b", "a", "c"]),
    ("", [""]),
    ("   ", []),
    (" a  b  ", ["", "a", "", "b"]),
    ("a\tb c\t", ["a\tb", "c\t"]),
])
def test_split_items(spark, line, items):
    assert _one_col(spark, [line]).select(split_items(F.col("line"))).head()[0] == items


def test_word_count_counts_empty_words(spark):
    lines = _one_col(spark, ["", "", "...", " a", "a a"])
    assert dict(rows(words.word_count(lines))) == {"": 3, "a": 3}


GOLDEN = ["B12 C31 D76 A12 B76 C31 D76 C31 A10 B12 D76",
          "D76 D76 B12 A12 C31 D76 B12 A12 D76 A12 C31"]
GOLDEN_COUNTS = {
    "A10": {"B12": 1, "D76": 1},
    "A12": {"A10": 1, "B12": 2, "B76": 1, "C31": 4, "D76": 4},
    "B12": {"A10": 1, "A12": 4, "B76": 1, "C31": 5, "D76": 5},
    "B76": {"A10": 1, "B12": 1, "C31": 2, "D76": 2},
    "C31": {"A10": 1, "A12": 3, "B12": 2, "B76": 1, "D76": 5},
    "D76": {"A10": 1, "A12": 4, "B12": 3, "B76": 1, "C31": 4},
}


def test_golden_pair_frequencies(spark):
    seqs = co.to_sequences(_one_col(spark, GOLDEN))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(co.pair_frequencies(seqs))}
    expected = {}
    for a, nbrs in GOLDEN_COUNTS.items():
        total = sum(nbrs.values())
        for b, n in nbrs.items():
            expected[(a, b)] = (n, total, n / total)
    assert got == expected
    assert len(got) == 26


@pytest.mark.parametrize("line,expected", [
    ("a b b a c", {("a", "b"): 2 / 3, ("a", "c"): 1 / 3, ("b", "a"): 0.5, ("b", "c"): 0.5}),
    ("a a", {}),
    ("a", {}),
    ("a * b", {("a", "*"): 0.5, ("a", "b"): 0.5, ("*", "b"): 1.0}),
    ("a ! b", {("a", "!"): 0.5, ("a", "b"): 0.5, ("!", "b"): 1.0}),
    ("a  b", {("a", ""): 0.5, ("a", "b"): 0.5, ("", "b"): 1.0}),
])
def test_pair_edge_cases(spark, line, expected):
    seqs = co.to_sequences(_one_col(spark, [line]))
    got = {(r[0], r[1]): r[4] for r in rows(co.pair_frequencies(seqs))}
    assert got == pytest.approx(expected)


def test_stripe_routes_agree(spark):
    seqs = co.to_sequences(_one_col(spark, GOLDEN + ["a b b a c", "a  b"]))
    direct = dict(rows(co.stripe_frequencies(seqs)))
    hybrid = dict(rows(co.pairs_to_stripes(co.pair_counts(seqs))))
    merged = co.normalize_stripes(co.merge_stripes(co.occurrence_stripes(seqs), ["item"]))
    assert direct == hybrid == dict(rows(merged))


LOG = '{host} - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 {size}'


def test_log_means(spark):
    # Made-up access-log lines for the test.
    cases = [("a.example", "100"), ("a.example", "201"), ("a.example", "-"),
             ("b.example", "0"), ("c.example", "-"), ("c.example", "1.5"),
             ("c.example", "1e3"), ("d.example", "+5"), ("d.example", "-3"),
             ("e.example", "2147483648"), ("f.example", "2000000000"),
             ("f.example", "2000000000"), ("g.example", "5\t"),
             ("h.example", "99999999999999999999")]
    lines = [LOG.format(host=h, size=s) for h, s in cases] + ["", "    "]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "entry_id long, line string")
    means = dict(rows(weblog.average_by_key(weblog.counted_entries(df), ["host"], "size")
                      .select("host", "mean")))
    assert means == {"a.example": 150.5, "b.example": 0.0, "d.example": 1.0,
                     "e.example": 2147483648.0, "f.example": 2000000000.0}


def test_extract_fields_blank_lines(spark):
    df = spark.createDataFrame([(1, ""), (2, "   "), (3, "h x 5\t")], "entry_id long, line string")
    got = {r[0]: (r[1], r[2]) for r in rows(weblog.extract_log_fields(df).select(
        "entry_id", "host", "size_text"))}
    assert got == {1: ("", ""), 2: (None, None), 3: ("h", "5\t")}


def test_parse_line_fields(spark):
    # Made-up access-log lines for the test.
    lines = [
        '10.0.0.1 - - [05/Jan/2026:20:02:33 -0800] "GET /a b.html HTTP/1.1" 200 1800',
        'h - u7 [31/Dec/2025:23:30:00 +0530]  "POST /x HTTP/1.0" 404 - "http://r/" "agent 1.0"',
        'h - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 5',
        'h - - [05/Jan/2026',
    ]
    df = spark.createDataFrame([(i, "s", None, l) for i, l in enumerate(lines)],
                               "entry_id long, server string, received_at timestamp_ntz, line string")
    out = {r["entry_id"]: r for r in weblog.classify_lines(df).collect()}
    import datetime
    assert out[0]["reason"] is None and out[0]["path"] == "/a b.html"
    assert out[0]["event_time"] == datetime.datetime(2026, 1, 6, 4, 2, 33)
    assert out[1]["reason"] is None and out[1]["bytes"] is None
    assert out[1]["referer"] == "http://r/" and out[1]["agent"] == "agent 1.0"
    assert out[1]["event_time"] == datetime.datetime(2025, 12, 31, 18, 0, 0)
    assert out[2]["reason"] is not None and out[3]["reason"] is not None


QUARTERLY = ['"","time","value"', '"1",2000,10', '"2",2000.25, 20', '"3",2000.5,30',
             '"4",2000.75,40', '"","time","value"', '"5",2001,14', '"6",2001.25001,26',
             '"7",2001.1,5']


def test_quarterly_fixture(spark):
    df = _one_col(spark, QUARTERLY)
    obs = series.parse_readings(df)
    stats = {r[0]: r[1:] for r in rows(series.group_moments(obs, ["quarter"]))}
    assert stats == {"NaN": (1, 5.0, 25.0), "Q1": (2, 24.0, 296.0), "Q2": (2, 46.0, 1076.0),
                     "Q3": (1, 30.0, 900.0), "Q4": (1, 40.0, 1600.0)}
    pop = {r[0]: (r[2], r[3]) for r in rows(weblog.population_stats(obs, ["quarter"], "value"))}
    assert pop["Q1"] == pytest.approx((12.0, 2.0)) and pop["Q2"] == pytest.approx((23.0, 3.0))
    samp = {r[0]: r[3] for r in rows(weblog.sample_stats(obs, ["quarter"], "value"))}
    assert samp["Q1"] == pytest.approx(2.828427, abs=1e-6) and samp["Q3"] == 0.0


def test_population_deviation_is_accurate_for_large_values(spark):
    df = spark.createDataFrame([("q", 1000000001.0), ("q", 1000000002.0), ("q", 1000000003.0)],
                               "quarter string, value double")
    std = rows(weblog.population_stats(df, ["quarter"], "value"))[0][3]
    assert std == pytest.approx(0.816497, abs=1e-6)


def test_bad_value_fails_the_job(spark):
    df = _one_col(spark, ['"1",2000,10', '"2",2000.25,abc'])
    with pytest.raises(Exception, match="not a number"):
        series.parse_readings(df).collect()


def test_header_dropped_everywhere(spark):
    df = _one_col(spark, QUARTERLY)
    assert series.drop_header_rows(df).count() == 7
