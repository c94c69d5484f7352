"""Quality rules whose cut-offs follow the corpus.

Every document gets a few measures of its text. Quantile sketches of the measures, one per
language and source, give fences: a document far outside what is usual for its own group is
rejected. Of shares where less is better only too much is judged, so that a clean document
passes among untidy ones; words may be too short or too long. Where junk is common it widens
the fences of its group, so these are bounded by what its lower quartile has. The fewer documents
a group has, the more its quartiles are mixed with those of its whole language. Two fixed
rules (too few words, too many repeated passages) apply everywhere. Everything runs in
built-in column expressions.

Defined results: a null or empty text has no words, so the fixed rule rejects it. A null
language or source is a group of its own. Repeated rows are judged alike. An empty table
gives an empty result. Columns other than the id, text, language and source are ignored by
``judge_documents`` and kept as they are by ``keep_good_documents``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqstats.session import checkpoint_root

SPACE = r"[ \t-\r]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Measures judged by fences, with the least distance of a fence from its quartile. The
#: distances keep groups whose values hardly vary from rejecting ordinary documents.
FENCED = {"symbol_share": 0.02, "shout_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.2, "word_length": 3.0}
#: The measure that has a lower fence as well.
TWO_SIDED = "word_length"
#: How far the shares of a document may lie above the lower quartile of its group, whatever the
#: group's fences. That quartile is clean until three quarters are junk, and a source of tables or
#: code has one of its own.
FARTHEST = {"symbol_share": 0.15, "shout_share": 0.1, "dup_line_share": 0.7, "repeat_share": 0.2}
#: By what factor word lengths may differ from the median of their language, if that is known.
#: Languages without spaces have very long words, so the corpus gives no bound.
LENGTH_FACTOR = 3.0
#: Interquartile ranges that a document may lie outside the quartiles.
REACH = 4.0
#: From so many documents on, a group's quartiles are all its own; below, in proportion.
OWN_FROM = 50


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_measures`` of counts over each whole text.

    Words repeated in five-word windows are found by sorting (window hash, position) pairs,
    which puts equal windows side by side, and measuring the union of the repeated windows.
    Only texts that have equal windows are sorted.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    window = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    pairs = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(
        F.transform("_pairs", lambda x, k: F.when((x["h"] == F.get("_pairs", k - 1)["h"]) | (x["h"] == F.get("_pairs", k + 1)["h"]), x["i"])),
        lambda i: i.isNotNull(),
    )
    covered = F.aggregate(
        F.transform("_repeated", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_repeated", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    return (
        docs.withColumns({
            "_words": F.array_remove(F.split(body, SPACE), ""),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
            "_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
            "_shouts": F.regexp_count(body, F.lit("!")),
        })
        .withColumn("_hashes", F.when(F.size("_words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_pairs", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), pairs))
        .withColumn("_repeated", F.when(F.col("_pairs").isNotNull(), F.sort_array(repeated)))
        .withColumn("_measures", F.struct(
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            F.col("_symbols").cast("bigint").alias("n_symbols"),
            F.col("_shouts").cast("bigint").alias("n_shouts"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        ))
        .drop("_words", "_lines", "_symbols", "_shouts", "_hashes", "_pairs", "_repeated")
    )


def _shares() -> dict[str, Column]:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbol_share": part("n_symbols", "word_chars"),
        "shout_share": part("n_shouts", "word_chars"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "word_length": part("word_chars", "n_words"),
    }


def fences(measures: DataFrame) -> DataFrame:
    """One row per language and source: ``<measure>_high``, and ``<measure>_low`` if two-sided.

    The sketches of a group are built by partial aggregation, so a source with a third of
    all documents costs no more than any other, and merging them gives the language's.
    """
    of_group = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(share).alias(name) for name, share in _shares().items()])
    of_lang = of_group.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(name).alias(f"_{name}") for name in FENCED])
    both = of_group.join(of_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    own = F.least(F.lit(1.0), F.col("n") / OWN_FROM)
    quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
    limits = []
    for name, least in FENCED.items():
        low, high = (own * quantile(F.col(name), q) + (1 - own) * quantile(F.col(f"_{name}"), q) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(least), REACH * (high - low))
        if name == TWO_SIDED:
            usual = F.when(F.col("lang").isNotNull(), quantile(F.col(f"_{name}"), 0.5))
            limits += [F.greatest(low - reach, usual / LENGTH_FACTOR).alias(f"{name}_low"), F.least(high + reach, usual * LENGTH_FACTOR).alias(f"{name}_high")]
        else:
            limits.append(F.least(high + reach, low + FARTHEST[name]).alias(f"{name}_high"))
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The measures, ``base_failed`` and ``kept`` of every document.

    The measures are few bytes a document, so they are written once to the checkpoint folder
    and read for the sketches and the verdicts; each text is read once.
    """
    checkpoint_root(docs.sparkSession)
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    measures = with_measures(plain).select("doc_id", "lang", "source", F.xxhash64("text", "lang", "source").alias("row_hash"), "_measures.*").checkpoint()
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    shares = _shares()
    outside = reduce(or_, [shares[name] > F.col(f"{name}_high") for name in FENCED]) | (shares[TWO_SIDED] < F.col(f"{TWO_SIDED}_low"))
    return (
        measures.join(fences(measures), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~outside)
        .select("doc_id", "row_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (columns doc_id, text, lang, source and any others) that pass.

    Verdicts are matched by id and a hash of the judged columns, so rows that share an id
    are judged each by its own text.
    """
    bad = judge_documents(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"], docs["lang"], docs["source"]) == bad["_hash"]), "left_anti")
