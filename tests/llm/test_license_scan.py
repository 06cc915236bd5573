import random

import pytest

from clanlens.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm import brute_force, made_up
from tests.llm.made_up import make_prose, table
from tests.support import assert_rows


def expected_rows(docs, notices=NOTICES, phrases=PHRASES, containment=0.9):
    return [
        (doc_id, *brute_force.license_findings(text, notices, phrases, containment))
        for doc_id, text in docs
    ]


def test_matches_wrapped_or_reworded_notices_but_not_scattered_words(spark):
    texts = [
        f"{make_prose(1)} Released UNDER\nthe MIT-License. CC BY-NC",
        "This License (the Apache one, version 2.0) is what it is licensed under.",
        "Released under the BSD License",
        f"all {make_prose(2)} rights {make_prose(3)} reserved",
        "Redistribution and use in source and binary forms, with or without\n# changes, are "
        "permitted provided that the following conditions are met",
    ]
    rows = sorted(scan_licenses(table(spark, enumerate(texts))).collect())
    assert [row.phrases for row in rows] == [
        [(81, "mit"), (85, "cc-by-nc")],
        [],
        [],
        [],
        [],
    ]
    labels = [{match.label for match in row.notices} for row in rows]
    assert labels == [{"mit"}, {"apache-2"}, set(), set(), {"bsd"}]
    assert rows[4].notices[0].containment == pytest.approx(18 / 19)


@pytest.mark.parametrize("containment", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(3)

    def make_skewed_text(max_words):
        return " ".join(
            f"w{int(rng.expovariate(0.15))}" for _ in range(rng.randint(1, max_words))
        )

    notices = [(f"notice {i}", make_skewed_text(12)) for i in range(15)]
    phrases = [("twice", "w0 w0"), ("once", "w9")]
    docs = [(doc_id, make_skewed_text(70)) for doc_id in range(100)]
    result = scan_licenses(table(spark, docs), notices, phrases, containment)
    assert_rows(result, expected_rows(docs, notices, phrases, containment))


def test_handles_edge_case_and_empty_inputs(spark):
    docs = (
        made_up.edge_case_docs()
        + [(None, "cc by nc cc by nc. All rights reserved")] * 2
    )
    assert_rows(scan_licenses(table(spark, docs)), expected_rows(docs))
    assert scan_licenses(table(spark, [])).isEmpty()


def test_empty_notice_and_phrase_lists_produce_no_matches(spark):
    assert_rows(
        scan_licenses(table(spark, [(1, "cc by nc")]), [], []), [(1, 3, [], [])]
    )
