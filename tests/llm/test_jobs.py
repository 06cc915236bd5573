"""Test each job with production parameters against brute-force results on the sample corpus."""

import zlib

import pyarrow.parquet as pq
import pytest

from clanlens.llm import jobs
from clanlens.llm.license_scan import NOTICES, PHRASES
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support import assert_rows


def read_rows(data_dir, table_name, *columns):
    data = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return list(zip(*(data[name] for name in columns)))


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_rows(medium_dir, "documents", "doc_id", "text")


def assert_result(result, schema, expected):
    assert ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes) == schema
    assert_rows(result, expected)


def test_suffix_array_dedup(spark, medium_dir, docs):
    assert_result(
        jobs.suffix_array_dedup(spark, medium_dir),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [
            (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes))
            for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force.without_repeated_bytes(
                docs, 200
            )
        ],
    )


def test_secret_scan(spark, medium_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_secrets_by_pattern(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, sha256(formatted_spans), formatted_spans))
    assert_result(
        jobs.secret_scan(spark, medium_dir),
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string",
        expected,
    )


def test_exact_dedup(spark, medium_dir, docs):
    assert_result(
        jobs.exact_dedup(spark, medium_dir),
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
        brute_force.exact_duplicate_groups(docs),
    )


def test_url_filter(spark, medium_dir):
    assert_result(
        jobs.url_filter(spark, medium_dir),
        "page_id bigint, host string, path string, rule string, verdict string",
        [
            (page_id, *brute_force.classify_url(url, jobs.URL_RULES))
            for page_id, url in read_rows(medium_dir, "pages", "page_id", "url")
        ],
    )


def test_license_scan(spark, medium_dir, docs):
    expected = []
    for doc_id, text in docs:
        n_words, phrases, notices = brute_force.license_findings(
            text, NOTICES, PHRASES, 0.9
        )
        starts, base_labels = [pos for pos, _ in phrases], {
            label for _, label in phrases
        }
        span = min(starts, default=None), max(starts, default=None)
        labels = [
            ",".join(sorted(names))
            for names in (base_labels, base_labels | {m[1] for m in notices})
        ]
        score = max((match[2] for match in notices), default=0.0)
        expected.append((doc_id, n_words, len(phrases), *span, *labels, score))
    assert_result(
        jobs.license_scan(spark, medium_dir),
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
        expected,
    )


def test_decontamination(spark, medium_dir, docs):
    expected = brute_force.contamination(
        docs, read_rows(medium_dir, "benchmark", "item_id", "text")
    )
    assert_result(
        jobs.decontamination(spark, medium_dir),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        [
            (
                doc_id,
                n_words,
                len(hits),
                len(item_ids),
                sha256(",".join(item_ids)),
                contaminated,
            )
            for doc_id, n_words, hits, item_ids, contaminated in expected
        ],
    )


def test_bpe_round_trip(spark, medium_dir, docs):
    assert_result(
        jobs.bpe_round_trip(spark, medium_dir),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        [
            (doc_id, n_tokens, sha256(ids), sha256(text or ""))
            for (doc_id, ids, n_tokens), (_, text) in zip(
                brute_force.token_ids(docs), docs
            )
        ],
    )


def test_minhash_near_dedup(spark, medium_dir, docs):
    assert_result(
        jobs.minhash_near_dedup(spark, medium_dir),
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
        [
            (*row, row[0] == row[2])
            for row in brute_force.near_duplicate_groups(docs, 0.85)
        ],
    )


def test_substring_dedup(spark, medium_dir, docs):
    assert_result(
        jobs.substring_dedup(spark, medium_dir),
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
        [
            (doc_id, n_words, n_removed, sha256(kept_text))
            for doc_id, n_words, n_removed, _, kept_text in brute_force.without_repeated_passages(
                docs, 13
            )
        ],
    )


def test_quality_classifier_meets_per_class_holdout_accuracy(spark, medium_dir, docs):
    result = jobs.quality_classifier(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result.collect()
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    assert sorted(row.doc_id for row in rows) == sorted(doc_id for doc_id, _ in docs)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label, min_accuracy in ((0, 0.9), (1, 0.98)):
        test_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in test_rows) / len(test_rows)
            >= min_accuracy
        )
