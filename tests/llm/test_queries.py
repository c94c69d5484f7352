"""The corpus queries on the small tables: their columns, folds and checksums, and the pipeline."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from conftest import rows
from seqstats.llm import byte_bpe, personal_data, queries
from seqstats.sources.tables import table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, base):
    return rows(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text"))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_byte_tokens_are_those_of_the_library(spark, base, texts):
    with open(byte_bpe.rank_file()) as lines:
        library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=byte_bpe.rank_table(lines.readlines()), special_tokens={})
    expected = Counter()
    for doc, text in texts:
        ids = library.encode_ordinary(text or "")
        expected[doc, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode())] += 1
    found = queries.byte_tokens(spark, base).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(rows(found)) == expected


def test_repeated_strings_leave_a_checksum_of_the_rest(spark, base, texts):
    size, first = 50, {}
    for doc, text in sorted(texts):
        body = (text or "").encode()
        for i in range(len(body) - size + 1):
            first.setdefault(body[i : i + size], doc)
    expected = Counter()
    for doc, text in texts:
        body = (text or "").encode()
        gone = np.zeros(len(body) + 1, bool)
        for i in range(len(body) - size + 1):
            if first[body[i : i + size]] < doc:
                gone[i : i + size] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if body else 0
        expected[doc, len(body), int(gone.sum()), spans, sha(bytes(np.frombuffer(body, np.uint8)[~gone[:-1]]))] += 1
    found = queries.repeated_strings(spark, base).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert Counter(rows(found)) == expected


def test_spans_of_personal_data_have_the_checksum_of_the_patterned_ones(spark, base, texts):
    expected = {}
    for doc, text in texts:
        spans = sorted(personal_data.fixed_spans(text or ""), key=lambda s: (s[0], personal_data.KINDS.index(s[2])))
        expected[doc] = sha(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode())
    found = rows(queries.personal_data_spans(spark, base).select("doc_id", "base_sha256", "n_email", "spans"))
    assert {r[0]: r[1] for r in found} == expected
    assert all(r[2] == r[3].count("email:") for r in found)


@pytest.mark.parametrize("query,folds,fold", [(queries.toxic_documents, 3, 1), (queries.document_languages, 4, 2)])
def test_scores_name_the_held_out_rows(spark, base, texts, query, folds, fold):
    found = rows(query(spark, base).select("doc_id", "held_out", "score"))
    assert Counter(r[0] for r in found) == Counter(doc for doc, _ in texts)
    assert all(out == (zlib.crc32(str(doc).encode()) % folds == fold) and 0 <= score <= 1 for doc, out, score in found)


def test_every_query_has_a_row_for_every_document(spark, base, texts):
    every = Counter(doc for doc, _ in texts)
    for query in (queries.document_quality, queries.near_documents, queries.license_notices):
        assert Counter(r.doc_id for r in query(spark, base).select("doc_id").collect()) == every


def test_pipeline_packs_what_its_stages_keep(spark, base, texts):
    packed = corpus_pipeline.run(spark, base).collect()
    judged = {r.doc_id for r in queries.document_quality(spark, base).where("kept").collect()}
    assert 0 < len({r.doc_id for r in packed}) <= len(judged) and {r.doc_id for r in packed} <= judged
    places = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id]
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 4096
