"""Each corpus operator against a plain version of its definition, on small made-up rows that
include nulls, empty and long texts, copies and ties."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from seqstats.llm import byte_bpe, language, lattice, packing, personal_data, quality, simhash, substring_dedup, token_counts, toxicity
from seqstats.llm.components import connected_components
from pyspark.sql import functions as F

WORDS = [f"{a}{b}{c}" for a in ("the", "ort", "é", "un") for b in ("ra", "li", "ß", "mo") for c in ("n", "st", "", "ka")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _words string, kept string"


def made_up(seed: int, count: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "word", "aaaa " * 300, " ".join(rng.choices(WORDS, k=9000))]
    while len(texts) < count:
        if rng.random() < 0.4:
            words = (rng.choice(texts) or "x").split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words[rng.randrange(2):]))
        else:
            texts.append(" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) + rng.choice(["", ".\n", "!! "]))
    rows = [(i, t, rng.choice(["en", None]), "s", 1, "extra", "extra") for i, t in zip(rng.sample(range(10**6), len(texts)), texts)]
    return [*rows, rows[7], (None, "no id at all", None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up(3)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def same_rows(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_repeated_strings_match_the_definition(docs, rows):
    size, first = 50, {}
    key = lambda r: (-(1 << 63) if r[0] is None else r[0])
    for row in sorted(rows, key=key):
        body = (row[1] or "").encode()
        for p in range(len(body) - size + 1):
            first.setdefault(body[p : p + size], key(row))
    expected = []
    for row in rows:
        body, gone = (row[1] or "").encode(), set()
        for p in range(len(body) - size + 1):
            if first[body[p : p + size]] < key(row):
                gone.update(range(p, p + size))
        expected.append((row[0], bytes(c for i, c in enumerate(body) if i not in gone)))
    found = substring_dedup.remove_repeated_strings(docs, block_bytes=9000).collect()
    same_rows([(r.doc_id, bytes(r.kept)) for r in found], expected)
    assert sum(len(r.removed) for r in found) > 5


def test_byte_tokens_equal_the_library_and_round_trip(docs, rows):
    path = byte_bpe.rank_file()
    with open(path) as lines:
        ranks = byte_bpe.rank_table(lines.readlines())
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    same_rows([(r.doc_id, bytes(r.ids), bytes(r.text)) for r in found],
              [(r[0], np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in rows])
    encoder, rng = byte_bpe.PrefixEncoder(ranks), random.Random(5)
    for _ in range(300):
        piece, cut = bytes(rng.choices(b"etaoin shrd", k=25)), rng.randrange(25)
        assert encoder.last_tokens(piece, encoder.last_tokens(piece[:cut])) == encoder.last_tokens(piece)


def test_packing_holds_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, sequence=512).collect()
    lengths, by_doc = Counter(), Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
        by_doc[r.doc_id] += r.length
    assert max(lengths.values()) <= 512
    expected = Counter()
    for r in rows:
        expected[r[0]] += len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1
    assert by_doc == expected
    assert len(lengths) <= packing.least_sequences(np.array([r.length for r in pieces]), 512) + 1


def test_packing_keeps_groups_that_exchanges_do_not_improve(spark, monkeypatch):
    """Only two pieces of 1,400 to 2,000 tokens fit in a sequence, and no bound certifies that."""
    monkeypatch.setattr(packing, "GROUP", 40)
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    word = next(w for w in ("the", "and", "of") if len(Tokenizer.from_file(path).encode(w, add_special_tokens=False).ids) == 1)
    docs = spark.createDataFrame([(i, " ".join([word] * rng.randint(1400, 1990))) for i in range(400)], "doc_id bigint, text string")
    pieces = packing.pack_documents(docs, path).collect()
    per_sequence = Counter(r.sequence_id for r in pieces)
    assert len(pieces) == 400 and set(per_sequence.values()) <= {1, 2} and len(per_sequence) <= 210
    assert len({r.sequence_id >> 24 for r in pieces}) > 5


def test_packed_pieces_hold_the_ids_that_they_name(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, expected = Tokenizer.from_file(path), []
    for r in rows:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(r[0], k, start, len(part), zlib.crc32(part.tobytes())) for k, start in enumerate(range(0, len(ids), 512)) for part in [ids[start : start + 512]]]
    found = packing.document_pieces(docs, path, sequence=512).select("doc_id", "piece", "start", "length", "ids_crc32")
    same_rows(found.collect(), expected)


def test_simhash_matches_the_definition(docs, rows):
    def plain(text):
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [(r[0], plain(r[1])) for r in rows]
    root = {m: min((d for d, x in marks if x == m and d is not None), default=None) for _, m in marks}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= 2 and root[b] is not None and (root[a] is None or root[b] < root[a]):
                    root[a], changed = root[b], True
    same_rows([(r.doc_id, r.fp % (1 << 64), r.component_id) for r in simhash.simhash_components(docs).collect()], [(d, m, root[m]) for d, m in marks])


def test_texts_that_share_an_id_are_judged_apart(spark):
    texts = [(1, "a b c d e"), (2, "a b c d e"), (2, "quite another text of its own"), (None, "a b c d e"), (3, None), (4, "")]
    kept = simhash.drop_near_copies(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    same_rows(kept, [texts[i] for i in (0, 2, 3, 4)])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 48))
    vectors = np.concatenate([centres, centres[:30] + 0.25 * rng.normal(size=(30, 48)), centres[:5], -centres[:3]])
    rows = [(i, v.tolist(), i % 2 if i > 100 else 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [float("nan")] * 48, 1), (903, vectors[0].tolist(), None), (904, [None] * 48, 1), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= near).all() and counts.sum() >= 0.9 * near.sum() > 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)


def test_personal_data_follows_the_patterns(spark):
    # All personal data and credentials here are made up for the test.
    text = "é a.b@c.example.org 10.0.0.300 10.0.0.30 , 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-2345 x@y password=9f86d081884c7d659a2f"
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"10\.0\.0\.30(?!0)", "card": r"4111 1111 1111 1111", "phone": r"\+1 \(555\) 010-2345"}
    expected = sorted((m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text))
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)] + [(9, "token: " + "a1b2c3d4e5f60718" * 2)] * 5, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert [tuple(s) for s in found[0].spans if s.kind != "secret"] == expected
    assert found[0].spans == found[3].spans and found[1].spans == found[2].spans == []
    assert "secret" in {s.kind for s in found[4].spans}
    assert [s[2] for s in personal_data.fixed_spans("0" * 5000 + ".1.1.1 " + "7" * 5000 + ".1.1.1")] == ["ip"]
    masked = [r.text for r in personal_data.redact_personal_data(docs).collect()]
    assert masked[1] is None and "<EMAIL>" in masked[0] and "4111 1111" not in masked[0]


def test_names_addresses_accounts_and_short_passwords_are_masked(spark):
    # All personal data and credentials here are made up for the test.
    text = "Dear Anna Schmidt, Dr. Orlo Venn lives at 12 Green Hill Road. IBAN DE89 3704 0044 0532 0130 00, call 030 1234567 or (555) 010-2345; password=Summer2024"
    plain = "On 2024-01-09 The Green Hill was open. The password is wrong, 1234567 people say."
    docs = spark.createDataFrame([(1, text)] + [(2, plain)] * 50, "doc_id bigint, text string")
    masked = [r.text for r in personal_data.redact_personal_data(docs).collect()]
    assert masked[0] == "Dear <NAME>, Dr. <NAME> lives at <ADDRESS>. IBAN <IBAN>, call <TEL> or <TEL>; password=<SECRET>"
    assert set(masked[1:]) == {plain}


def test_accounts_end_where_their_country_says(spark):
    # All accounts are made up for the test.
    text = "IBAN BE68 5390 0754 7034 BIC KREDBEBB, IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert [r.text for r in personal_data.redact_personal_data(docs).collect()] == ["IBAN <IBAN> BIC KREDBEBB, IBAN <IBAN> BIC CAIXESBB."]


def test_unreliable_signs_of_one_kind_do_not_touch_another(spark):
    # All names are made up for the test. Most numbers after "call" are dates here, which says
    # nothing about the names after a title.
    wrong = "Call 2024-01-09 or text 2023-05-06 to join."
    docs = spark.createDataFrame([(1, "Ask Dr. Orlo Venn or Dr. Orlo.")] + [(2, wrong)] * 3000, "doc_id bigint, text string")
    masked = [r.text for r in personal_data.redact_personal_data(docs).collect()]
    assert masked[0] == "Ask Dr. <NAME> or Dr. <NAME>." and set(masked[1:]) == {wrong}


def test_quality_measures_match_the_definition(docs, rows):
    expected = []
    for doc, text, *_ in rows:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    judged = quality.judge_documents(docs)
    same_rows([tuple(r) for r in judged.drop("row_hash", "kept").collect()], expected)
    assert quality.keep_good_documents(docs).count() == judged.where("kept").count() > 0
    assert judged.where("kept and base_failed").count() == 0


def kept_by_kind(spark, groups):
    """The share of kept documents by kind, for made-up ``groups`` of (source, kind, count, end of every second word)."""
    rng, rows, kinds = random.Random(4), [], {}
    for source, kind, count, mark in groups:
        for _ in range(count):
            kinds[len(rows)] = kind
            rows.append((len(rows), " ".join(w + mark * (i % 2) for i, w in enumerate(rng.choices(WORDS, k=200))), "en", source))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = Counter(kinds[r.doc_id] for r in quality.keep_good_documents(docs).collect())
    return {kind: kept[kind] / n for kind, n in Counter(kinds.values()).items()}


def test_plain_documents_pass_in_untidy_sources(spark):
    assert kept_by_kind(spark, [("tables", "table", 90, " |"), ("tables", "prose", 10, ""), ("news", "news", 300, "")]) == {"table": 1, "prose": 1, "news": 1}


def test_junk_goes_where_it_is_common(spark):
    groups = [("spam", "junk", 260, " $$$"), ("spam", "prose", 140, ""), ("tables", "table", 90, " |"), ("news", "news", 100, "")]
    assert kept_by_kind(spark, groups) == {"junk": 0, "prose": 1, "table": 1, "news": 1}


@pytest.mark.parametrize("count", [49, 100])
def test_a_source_of_code_is_judged_by_its_own_measures(spark, count):
    assert kept_by_kind(spark, [("code", "code", count, " {$x | y}"), ("news", "news", 300, "")]) == {"code": 1, "news": 1}


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    sounds = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "pf", "eit"]}
    def text(lang, n=60):
        return " ".join("".join(rng.choices(sounds[lang], k=rng.randint(2, 4))) for _ in range(n))
    rows = []
    for i in range(400):
        lang, bad = rng.choice("xy") * 2, i % 5 == 0
        rows.append((i, text(lang) + (" vilekami vileto vilesch" if bad else ""), lang, int(bad)))
    docs = spark.createDataFrame(rows + [(1000, None, "xx", None), (1001, "12 !!", "xx", None)], "doc_id bigint, text string, lang string, toxic int")
    found = {r.doc_id: r.languages for r in language.identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(found[i][0].lang == lang for i, _, lang, _ in rows)
    assert found[1000][0].lang == found[1001][0].lang == "und"
    names, logs = language.learn_languages(docs)
    assert len(language.mixture(text("xx") + " " + text("yy"), logs)) == 2
    learned = docs.where("doc_id % 2 = 0")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"))).collect()}
    assert all((scores[i] >= 0.7) == bool(bad) for i, _, _, bad in rows) and scores[1000] < 0.5


def test_rare_toxic_words_count_beyond_the_sample(spark):
    rng, rows = random.Random(6), []
    vile = [a + b + "zix" for a in ("ka", "mu", "so", "vi", "pe", "gy") for b in ("ba", "do", "fi", "ju", "we", "xo")]
    for i in range(1200):
        bad = "" if i % 5 else " raremean" if i % 240 == 0 else " " + " ".join(rng.sample(vile, 2))
        rows.append((i, " ".join(rng.choices(WORDS, k=30)) + bad, int(bad != "")))
    docs = spark.createDataFrame([*rows, *[(5000, "copied three times", 1)] * 3], "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), sample=200)
    assert model.score("the raremean") >= 0.7 > 0.5 > model.score("copied three times")


@pytest.mark.parametrize("toxic", [0.1, 0.5])
def test_rare_clean_words_are_not_toxic(spark, toxic):
    """Every document has rare words of its own and of a few others. Chance alone makes many of them
    look toxic where half the labels are."""
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        rare = ["".join(rng.choices("abcdefghij", k=1)) + f"{WORDS[rng.randrange(64)]}{WORDS[rng.randrange(64)]}" for _ in range(60)]
        bad = rng.random() < toxic
        rows.append((i, " ".join(rng.choices(WORDS, k=30) + rare + ["vilekami", "zixo"] * bad), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id % 3 > 0").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).collect()}
    assert all(scores[i] >= 0.7 for i, _, bad in rows if bad and i in scores)
    assert sum(scores[i] >= 0.7 for i, _, bad in rows if not bad and i in scores) <= 2


def test_long_white_space_has_the_same_tokens(spark):
    with open(byte_bpe.rank_file()) as lines:
        encoder = token_counts.TokenEnds(byte_bpe.rank_table(lines.readlines()))
    for text in ("a" + " " * 20_000 + "b c", "\n" * 15_001, "x" + " \n\t" * 5_000 + "y's"):
        ids = encoder.library.encode_ordinary(text)
        assert token_counts.LONG_SPACE.search(text) and encoder.find(text).tolist() == np.cumsum(encoder.lengths[ids]).tolist()
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 2_000_000)], "doc_id bigint, text string")
    found = token_counts.section_tokens(docs, byte_bpe.rank_file()).groupBy("doc_id").agg(F.count("*"), F.max("end"), F.sum("n_tokens") > 1).collect()
    same_rows(found, [(1, 1, 2_000_002, True), (2, 2_000_000, 2_000_000, True)])


def test_line_tokens_add_up(docs, rows):
    path = byte_bpe.rank_file()
    totals = lambda rule: Counter({r.doc_id: r.n for r in token_counts.section_tokens(docs, path, rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()})
    expected = Counter()
    for r in byte_bpe.encode_documents(docs, path).collect():
        expected[r.doc_id] += len(r.ids) // 4
    assert totals("first") == totals("last") == expected
    assert token_counts.allocate(np.array([3, 6, 9]), np.array([4, 9])).tolist() == [2, 1]
    assert token_counts.allocate(np.array([3, 6, 9]), np.array([4, 9]), "last").tolist() == [1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = byte_bpe.rank_file()
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    results = [
        substring_dedup.remove_repeated_strings(docs), byte_bpe.encode_documents(docs, path), packing.pack_documents(docs, words),
        simhash.simhash_components(docs), personal_data.find_personal_data(docs), quality.judge_documents(docs), quality.keep_good_documents(docs),
        language.identify_languages(docs, F.lit(True)), toxicity.score_toxicity(docs, model), token_counts.section_tokens(docs, path),
        lattice.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
