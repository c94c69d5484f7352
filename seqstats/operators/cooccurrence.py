"""Forward co-occurrence of items in sequences: windows, pairs, counts, frequencies and
stripes (one sparse map per item).

The window of position ``i`` holds the items after it up to, but not including, the
next item equal to it, or to the end of the sequence. ``N(a, b)`` counts how often
``b`` falls in a window of ``a`` over all sequences, and the relative frequency is
``N(a, b) / sum_x N(a, x)``.

Plan shape: pairs are never shuffled. Every task owns items with about as many pairs as the others'.
A sequence goes to the tasks that own one of its items, from the first of these on. There the pairs
are generated and counted, and all pairs of an item meet, so that its total, its stripe and the
order of the result need no further shuffle. The number of tasks depends on the cores, not on the
data, so what is shuffled grows as the sequences do. A task with many pairs counts one range of its
items after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from math import ceil
from operator import and_

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqstats.functions.arrays import count_map, forward_windows, let, window_bounds
from seqstats.functions.pairs import PairCounter, deal, range_of, received
from seqstats.functions.text import split_items, words
from seqstats.plans.store import materialize
from seqstats.session import new_work_dir

#: Pairs that are counted at a time, about; fewer when this leaves cores idle, but not below the second number.
PAIRS, LEAST_PAIRS = 1 << 27, 1 << 20
#: Vocabularies of so many items are sent to the tasks, so that the pairs stay where they are.
SMALL_VOCABULARY = 1_000_000


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out over the session's shuffle partitions.

    Window and pair generation multiplies the rows, most of all for long sequences. The
    raw lines are small beside the pairs, so moving them first is cheap and lets every core
    take its share however few files or row groups the table has.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def to_sequences(df: DataFrame, text: str = "line", out: str = "items") -> DataFrame:
    """Add ``out``: the line split at single spaces after trailing spaces are removed."""
    return df.withColumn(out, split_items(F.col(text)))


def to_word_sequences(df: DataFrame, text: str = "line", out: str = "items") -> DataFrame:
    """Add ``out``: the line's words (runs of ASCII word characters), no empty words."""
    return df.withColumn(out, words(F.col(text)))


def neighbor_windows(df: DataFrame, items: str = "items",
                     keep: list[str] | None = None) -> DataFrame:
    """One row per position: ``keep``, ``pos`` (1-based), ``item``, ``neighbors``.

    Empty windows are kept. Each output row carries only its own window, never the
    whole sequence.
    """
    keep = keep or []
    return (spread(df).select(*keep, F.explode(forward_windows(F.col(items))).alias("w"))
              .select(*keep, (F.col("w.pos") + 1).alias("pos"), F.col("w.item").alias("item"),
                      F.col("w.neighbors").alias("neighbors")))


def neighbor_pairs(df: DataFrame, items: str = "items",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per window member: ``keep``, ``pos``, ``npos`` (both 1-based), ``item``,
    ``neighbor``."""
    keep = keep or []
    return (neighbor_windows(df, items, keep)
            .select(*keep, "pos", "item", F.posexplode("neighbors").alias("k", "neighbor"))
            .select(*keep, "pos", (F.col("pos") + F.col("k") + 1).alias("npos"), "item",
                    "neighbor"))


class _Coded:
    """Pair counts on 64-bit item codes, with the vocabulary to decode them."""

    def __init__(self, counts: DataFrame, vocabulary: DataFrame | None):
        self.counts = counts
        self.vocabulary = vocabulary
        self.small = vocabulary is not None and vocabulary.count() <= SMALL_VOCABULARY

    def decode(self, df: DataFrame, col: str) -> DataFrame:
        """Replace the codes in ``col`` by their text (a join with the vocabulary)."""
        if self.vocabulary is None:
            return df
        text = self.vocabulary.select(F.col("code").alias(col), F.col("text").alias("_text"))
        cols = [F.col("_text").alias(col) if c == col else F.col(c) for c in df.columns]
        return df.join(F.broadcast(text) if self.small else text, col).select(*cols)


def _hash(*columns: Column | str) -> Column:
    return F.xxhash64(*columns)


def _code(text: Column, shared: list[str], seed: int) -> Column:
    return F.when(text.isin(shared), _hash(F.lit(seed), text)).otherwise(_hash(text)) if shared else _hash(text)


def item_codes(texts: DataFrame) -> tuple[DataFrame, Callable[[Column], Column]]:
    """The vocabulary (``code, text``) of the one-column frame ``texts``, written once to the
    checkpoint folder, and the function that gives a text's code.

    A code is the text's 64-bit hash. Texts that share a hash are hashed again with another seed
    until every code is unique. Among a hundred billion texts some 500 are expected to share one;
    only these are collected.
    """
    shared: list[str] = []
    for seed in count():
        vocabulary = materialize(
            texts.toDF("text").distinct().select(_code(F.col("text"), shared, seed).alias("code"), "text"),
            new_work_dir(texts.sparkSession, "vocabulary"))
        twice = vocabulary.groupBy("code").count().filter(F.col("count") > 1)
        found = [text for text, in vocabulary.join(twice, "code", "left_semi").select("text").collect()]
        if not found:
            return vocabulary, lambda text: _code(text, shared, seed)
        shared = sorted({*shared, *found})
        texts = vocabulary.select("text")


def _tasks(df: DataFrame) -> int:
    """Tasks that share the items at most. Each may need every sequence, so more of them shuffle more."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def _ranges(df: DataFrame, items: str) -> list:
    """Where ranges of items with about equally many pairs start, without the first range. Every
    task can have equally many ranges.

    They are judged by a sample of the sequences. This only decides which task counts what."""
    size = F.size(items).cast("bigint")
    n, pairs = df.filter(size > 1).agg(F.count(F.lit(1)), F.sum(size * (size - 1) / 2)).head()
    ranges = max(1, int(min((pairs or 0) / LEAST_PAIRS, _tasks(df))))
    ranges *= max(1, ceil((pairs or 0) / PAIRS / ranges))
    if ranges < 2:
        return []
    weights = window_totals(df.filter(size > 1).sample(min(1.0, 20_000 / n), 1), items)
    upto = Window.orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("total").over(upto), F.lit(0)) * ranges / F.sum("total").over(Window.partitionBy()))
    starts = weights.select("item", part.alias("part")).groupBy("part").agg(F.min("item").alias("start"))
    return sorted(start for start, in starts.select("start").collect())[1:]


def _counted(df: DataFrame, items: str, keys: list[str], result: str,
             rows: Callable[[PairCounter], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``rows`` of the counter of every range of items (and of every group of ``keys``), with the
    columns ``result`` after the keys. Without keys, rows are in the order of their items."""
    if keys:
        return _counted_by_key(df, items, keys, result, rows)
    bounds = _ranges(df, items)
    each = ceil((len(bounds) + 1) / _tasks(df))
    starts = bounds[each - 1::each]
    range_owner, task_owner = range_of(bounds), range_of(starts)

    def count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences stay compressed while they wait for the next range.
        held = batches if each == 1 else list(batches)
        for k in range(each):
            counter = PairCounter()
            for part, sequences in received(held):
                counter.add(sequences, lambda values: range_owner(values) == part * each + k)
            yield from rows(counter)

    dealt = spread(df.select(items)).mapInArrow(lambda batches: deal(batches, task_owner), "part int, data binary")
    return dealt.repartitionById(len(starts) + 1, F.col("part")).mapInArrow(count_ranges, result)


def _counted_by_key(df: DataFrame, items: str, keys: list[str], result: str,
                    rows: Callable[[PairCounter], Iterator[pa.RecordBatch]]) -> DataFrame:
    """All sequences of a group go to one task, or to several that own some of the items each when
    the group has very many pairs."""
    size = F.size(items).cast("bigint")
    large = (df.groupBy(*keys).agg(F.ceil(F.sum(size * (size - 1) / 2) / PAIRS).cast("int").alias("_parts"))
               .filter(F.col("_parts") > 1).select(*[F.col(k).alias(f"_{k}") for k in keys], "_parts"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    parts = F.coalesce("_parts", F.lit(1))
    dealt = df.select(*keys, items).join(large, same, "left").select(
        *keys, F.col(items).alias("_items"), parts.alias("_parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))

    def count_group(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter()
        *group, parts, part = key

        def owned(values: pa.Array):
            return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False) % parts.as_py() == part.as_py()

        for batch in batches:
            counter.add(batch.column("_items").drop_null(), owned)
        for batch in rows(counter):
            named = {k: pa.repeat(value, len(batch)) for k, value in zip(keys, group)}
            yield pa.record_batch(named | dict(zip(batch.schema.names, batch.columns)))

    schema = "".join(f"`{k}` {df.schema[k].dataType.simpleString()}, " for k in keys)
    # The sequences are small beside their pairs, so by size alone they would end up in very few tasks.
    return dealt.repartition(_tasks(df), *keys, "_part").groupBy(*keys, "_parts", "_part").applyInArrow(count_group, schema + result)


def _item_type(df: DataFrame, items: str) -> str:
    return df.schema[items].dataType.elementType.simpleString()


def _counted_pairs(df: DataFrame, items: str, keys: list[str], encode: bool, least: float = 0) -> _Coded:
    """``keys, item, neighbor, n, total`` of pairs that occur ``least`` times or more, on 64-bit codes of the items or, without ``encode``, on the
    items themselves."""
    vocabulary = None
    if encode:
        vocabulary, code = item_codes(df.select(F.explode(F.col(items))))
        df = df.withColumn(items, F.transform(F.col(items), code))
    kind = _item_type(df, items)
    counts = _counted(df, items, keys, f"item {kind}, neighbor {kind}, n bigint, total bigint",
                      lambda counter: counter.pairs(least))
    return _Coded(counts, vocabulary)


def pair_counts(df: DataFrame, items: str = "items", keys: list[str] | None = None,
                encode: bool = True, least: float = 0) -> DataFrame:
    """``N(item, neighbor)`` (per ``keys`` when given) of ``least`` or more: keys, item, neighbor, n.

    With ``encode`` the pairs are counted on exact 64-bit item codes and decoded at the end by
    joins with the vocabulary. Without it, the rows are in the order of item and neighbor.
    """
    coded = _counted_pairs(df, items, keys or [], encode, least)
    return coded.decode(coded.decode(coded.counts.drop("total"), "item"), "neighbor")


def count_stripes(df: DataFrame, items: str = "items", keys: list[str] | None = None) -> DataFrame:
    """Counted pairs folded into one map per item: keys, item, stripe (neighbor -> count)."""
    kind = _item_type(df, items)
    return _counted(df, items, keys or [], f"item {kind}, stripe map<{kind}, bigint>", lambda counter: counter.stripes(False))


def _event_sequences(events: DataFrame, record_keys: list[str], order_cols: list[str], item: str) -> DataFrame:
    """One row ``items`` for every record of ``events``, in their order. Written once, as counting
    reads the sequences several times."""
    element = F.struct(*order_cols, F.col(item).alias("_item"))
    sequences = (events.dropna(subset=[*record_keys, item]).groupBy(*record_keys)
                       .agg(F.sort_array(F.collect_list(element)).alias("_elements"))
                       .select(F.col("_elements._item").alias("items")))
    return materialize(sequences, new_work_dir(events.sparkSession, "event_sequences"))


def pair_counts_from_events(events: DataFrame, record_keys: list[str], order_cols: list[str],
                            slot: Column | None = None, item: str = "item", encode: bool = True) -> DataFrame:
    """``N(item, neighbor)`` for sequences stored as one row per element.

    The elements of a record are put in order in one row, which holds no more than, say, the
    requests of one client on one day. Pairs are then counted as in :func:`pair_counts`, so they
    are never joined or shuffled. ``slot``, a coarse form of the order, is only kept for callers
    that name it; it changes nothing.
    """
    return pair_counts(_event_sequences(events, record_keys, order_cols, item), encode=encode)


def pair_frequencies_from_events(events: DataFrame, record_keys: list[str],
                                 order_cols: list[str], slot: Column | None = None, item: str = "item",
                                 encode: bool = True) -> DataFrame:
    """Relative frequencies for sequences stored as one row per element (see
    :func:`pair_counts_from_events`)."""
    return pair_frequencies(_event_sequences(events, record_keys, order_cols, item), encode=encode)


def item_marginals(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per item: ``total`` = sum of its pair counts (neighbors, not occurrences)."""
    keys = keys or []
    return counts.groupBy(*keys, "item").agg(F.sum("n").alias("total"))


def window_totals(df: DataFrame, items: str = "items",
                  keys: list[str] | None = None) -> DataFrame:
    """Per item: ``total`` = the summed lengths of its windows, which equals the sum of its
    pair counts. Items without any neighbor have no row."""
    keys = keys or []
    bounds = spread(df).select(*keys, F.explode(window_bounds(F.col(items))).alias("w"))
    return (bounds.groupBy(*keys, F.col("w.item").alias("item"))
                  .agg(F.sum("w.wlen").alias("total")).filter(F.col("total") > 0))


def pair_lift(df: DataFrame, items: str = "items") -> DataFrame:
    """Per pair: n, freq, ``share`` (the neighbor's part of all item occurrences) and
    ``lift`` = freq / share."""
    single = (df.select(F.explode(items).alias("neighbor")).groupBy("neighbor")
                .agg(F.count(F.lit(1)).alias("_n")))
    every = single.agg(F.sum("_n").alias("_all"))
    # Written first, so that its known size decides whether the pairs have to move for the join.
    share = materialize(single.crossJoin(F.broadcast(every)).select(
        "neighbor", (F.col("_n") / F.col("_all")).alias("share")), new_work_dir(df.sparkSession, "item_shares"))
    return pair_frequencies(df, items).join(share, "neighbor").select(
        "item", "neighbor", "n", "freq", "share", (F.col("freq") / F.col("share")).alias("lift"))


def pair_frequencies_from_counts(counts: DataFrame,
                                 keys: list[str] | None = None) -> DataFrame:
    """Add ``total`` and ``freq = n / total`` to pair counts.

    Totals are summed per item, with a partial step, written, and joined back, so no task has to
    hold all neighbors of one item. ``counts`` is read twice; pass a stored table.
    """
    keys = keys or []
    totals = materialize(item_marginals(counts, keys), new_work_dir(counts.sparkSession, "item_totals"))
    return counts.join(totals, [*keys, "item"]).select(
        *keys, "item", "neighbor", "n", "total", (F.col("n").cast("double") / F.col("total")).alias("freq"))


def pair_frequencies(df: DataFrame, items: str = "items",
                     keys: list[str] | None = None, encode: bool = True) -> DataFrame:
    """Relative frequency as pairs: keys, item, neighbor, n, total, freq.

    Without ``encode``, the rows are in the order of item and neighbor (see :func:`pair_counts`).
    """
    coded = _counted_pairs(df, items, keys or [], encode)
    freqs = coded.counts.withColumn("freq", F.col("n").cast("double") / F.col("total"))
    return coded.decode(coded.decode(freqs, "item"), "neighbor")


def top_neighbors(freqs: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent neighbors of each item (ties broken by neighbor text),
    with ``rank`` 1..k. Only what is among the best of its item in a batch of rows is shuffled
    and ranked."""
    keys = keys or []
    order = [(c, "ascending") for c in (*keys, "item")] + [("n", "descending"), ("neighbor", "ascending")]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(order)
            # A row is left out when the one k places above it belongs to the same item.
            same = [pc.fill_null(pc.equal(c.slice(k), c.slice(0, max(0, len(c) - k))), False) for c in map(batch.column, (*keys, "item"))]
            yield pa.concat_batches([batch.slice(0, k), batch.slice(k).filter(pc.invert(reduce(pc.and_, same)))])

    freqs = freqs.select(*keys, "item", "neighbor", "n", "freq")
    freqs = freqs.mapInArrow(best, freqs.schema)
    w = Window.partitionBy(*keys, "item").orderBy(F.col("n").desc(), F.col("neighbor"))
    return (freqs.withColumn("rank", F.row_number().over(w))
                 .filter(F.col("rank") <= k)
                 .select(*keys, "item", "rank", "neighbor", "n", "freq"))


def occurrence_stripes(df: DataFrame, items: str = "items",
                       keep: list[str] | None = None) -> DataFrame:
    """One count map per position: ``keep``, ``pos``, ``item``, ``stripe``
    (window member -> occurrences in the window; an empty window gives ``{}``)."""
    keep = keep or []
    return (neighbor_windows(df, items, keep)
            .select(*keep, "pos", "item", count_map(F.col("neighbors")).alias("stripe")))


def merge_stripes(df: DataFrame, keys: list[str], stripe: str = "stripe") -> DataFrame:
    """Add count maps element by element per key; keys whose merged map is empty
    have no row.

    Entries are summed by ``(keys, neighbor)`` with a partial aggregate, then folded
    into one map per key with entries in key order.
    """
    entries = df.select(*keys, F.explode(F.col(stripe)).alias("neighbor", "c"))
    summed = entries.groupBy(*keys, "neighbor").agg(F.sum("c").alias("n"))
    return counts_to_stripes(summed, keys, value="n", out=stripe)


def counts_to_stripes(counts: DataFrame, keys: list[str], value: str = "n",
                      out: str = "stripe") -> DataFrame:
    """Fold ``(keys, neighbor, value)`` rows into one map per key, entries sorted."""
    return (counts.groupBy(*keys)
                  .agg(F.map_from_entries(F.sort_array(F.collect_list(
                      F.struct(F.col("neighbor"), F.col(value))))).alias(out)))


def normalize_stripes(df: DataFrame, stripe: str = "stripe", out: str | None = None) -> DataFrame:
    """Divide each map by the sum of its own values (maps of doubles summing to 1).

    The sum is bound once per map with :func:`let`; written as a separate column it
    would be inlined into the per-entry lambda and recomputed for every entry.
    """
    out = out or stripe

    def scale(m):
        total = F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        return let(total, lambda t: F.transform_values(m, lambda k, v: v.cast("double") / t))

    return df.withColumn(out, let(F.col(stripe), scale))


def pairs_to_stripes(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fold counted pairs into one frequency map per item: keys, item, stripe."""
    keys = keys or []
    return normalize_stripes(counts_to_stripes(counts, [*keys, "item"]))


def stripe_frequencies(df: DataFrame, items: str = "items",
                       keys: list[str] | None = None, encode: bool = True) -> DataFrame:
    """Relative frequency as stripes: one neighbor -> frequency map per item, its most frequent entries first.

    The maps are built where the pairs are counted, so pairs never become rows. Items are coded
    only to be sent, so ``encode`` makes no difference here.
    """
    kind = _item_type(df, items)
    return _counted(df, items, keys or [], f"item {kind}, stripe map<{kind}, double>", lambda counter: counter.stripes(True))
