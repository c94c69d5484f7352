"""Co-occurrence operators against a brute-force statement of the definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from conftest import rows
from seqstats.operators import cooccurrence as co

ALPHABET = ["a", "b", "c", "*", "", "A"]
sequences = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12), min_size=1, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _seqs(spark, seqs):
    return spark.createDataFrame([(i, s) for i, s in enumerate(seqs)],
                                 "record_id long, items array<string>")


@SETTINGS
@given(seqs=sequences)
def test_pair_frequencies_match_definition(spark, seqs):
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(co.pair_frequencies(_seqs(spark, seqs)))}
    assert got == brute.frequencies(seqs)


@SETTINGS
@given(seqs=sequences)
def test_windows_match_definition(spark, seqs):
    got = {(r[0], r[1]): (r[2], r[3])
           for r in rows(co.neighbor_windows(_seqs(spark, seqs), keep=["record_id"]))}
    expected = {(i, p + 1): (a, w) for i, s in enumerate(seqs)
                for p, (a, w) in enumerate(brute.windows(s))}
    assert got == expected


@SETTINGS
@given(seqs=sequences)
def test_stripes_match_pairs(spark, seqs):
    df = _seqs(spark, seqs)
    freqs = brute.frequencies(seqs)
    stripes = dict(rows(co.stripe_frequencies(df)))
    assert {(a, b): v for a, m in stripes.items() for b, v in m.items()} == \
        {k: v[2] for k, v in freqs.items()}
    occ = rows(co.occurrence_stripes(df, keep=["record_id"]))
    for rec, pos, item, stripe in occ:
        _, w = brute.windows(seqs[rec])[pos - 1]
        assert stripe == {b: w.count(b) for b in set(w)}


def test_result_does_not_depend_on_partitioning(spark):
    seqs = [["x", "y", "x", "z"] * 5, ["a", "b"], ["z", "y", "x"]] * 7
    df = _seqs(spark, seqs)
    one = sorted(rows(co.pair_frequencies(df.repartition(1))))
    many = sorted(rows(co.pair_frequencies(df.repartition(7))))
    assert one == many


def test_long_sequence_matches_definition(spark):
    import random
    rnd = random.Random(7)
    seqs = [[f"i{rnd.randint(0, 40)}" for _ in range(800)], [f"w{k}" for k in range(300)]]
    got = {(r[0], r[1]): r[2] for r in rows(co.pair_counts(_seqs(spark, seqs)))}
    assert got == dict(brute.pair_counts(seqs))


@SETTINGS
@given(seqs=sequences)
def test_event_row_counts_match_definition(spark, seqs):
    events = spark.createDataFrame(
        [(i, p, x) for i, s in enumerate(seqs) for p, x in enumerate(s)],
        "record_id long, pos int, item string")
    got = {(r[0], r[1]): r[2] for r in rows(
        co.pair_counts_from_events(events, ["record_id"], ["pos"], F.floor(F.col("pos") / 3), "item"))}
    assert got == dict(brute.pair_counts(seqs))
    text = {(r[0], r[1]): r[2] for r in rows(
        co.pair_counts_from_events(events, ["record_id"], ["pos"], F.floor(F.col("pos") / 3), "item", encode=False))}
    assert text == got
    freqs = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(
        co.pair_frequencies_from_events(events, ["record_id"], ["pos"], F.floor(F.col("pos") / 3), "item"))}
    assert freqs == brute.frequencies(seqs)


@SETTINGS
@given(seqs=sequences)
def test_coded_and_text_counting_agree(spark, seqs):
    df = _seqs(spark, seqs)
    assert sorted(rows(co.pair_frequencies(df))) == sorted(rows(co.pair_frequencies(df, encode=False)))
    assert dict(rows(co.stripe_frequencies(df))) == dict(rows(co.stripe_frequencies(df, encode=False)))


def test_coded_counting_with_keys(spark, data_dir):
    from seqstats.sources import tables
    seqs = co.to_sequences(tables.item_lines(spark, f"{data_dir}/sf0.001").select("source", "line"))
    coded = rows(co.stripe_frequencies(seqs, keys=["source"]))
    text = rows(co.stripe_frequencies(seqs, keys=["source"], encode=False))
    assert {(r[0], r[1]): r[2] for r in coded} == {(r[0], r[1]): r[2] for r in text}
    for _, _, stripe in coded:
        assert abs(sum(stripe.values()) - 1.0) < 1e-9


def test_items_whose_hashes_clash_are_counted_apart(spark, monkeypatch):
    """With hashes below 400, some of 40 items clash at first, and some of these again."""
    monkeypatch.setattr(co, "_hash", lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(400)))
    df = spark.createDataFrame([([f"i{(k * j) % 41}" for j in range(1, 12)],) for k in range(41)], "items array<string>")
    assert sorted(rows(co.pair_counts(df))) == sorted(rows(co.pair_counts(df, encode=False)))
