import hypothesis
import numpy as np
import pytest
from hypothesis.strategies import integers

from clanlens.llm.decontamination import find_contamination
from clanlens.llm.wu_manber import WuManber
from tests.llm import brute_force, made_up
from tests.llm.made_up import make_prose, table
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(integers(1, 13), integers(0, 700), integers(2, 9))
def test_wu_manber_finds_all_occurrences(length, n_words, vocab_size):
    rng = np.random.default_rng(n_words)
    words = rng.integers(0, vocab_size, n_words)
    ngrams = brute_force.ngrams(words.tolist(), length)
    patterns = sorted(
        {*ngrams[::37], tuple(rng.integers(0, vocab_size, length).tolist())}
    )

    matches = zip(*WuManber(np.array(patterns)).search(words))

    expected = [
        (i, patterns.index(ngram))
        for i, ngram in enumerate(ngrams)
        if ngram in patterns
    ]
    assert sorted(matches) == expected


@pytest.mark.parametrize("bytes_per_pass", [8_000, 10**7])
def test_handles_edge_case_inputs(spark, bytes_per_pass):
    docs = made_up.edge_case_docs()
    items = [
        *(
            (10, make_prose(8, 2500).upper()),
            (9, make_prose(8, 40)),
            (9, make_prose(2, 13)),
            (2, make_prose(8, 2500)),
        ),
        *(
            (3, "One!"),
            (4, "la, la, la"),
            (None, make_prose(4, 20)),
            (5, None),
            (6, "?!"),
            (7, "it s"),
        ),
    ]
    result = find_contamination(
        table(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        bytes_per_pass=bytes_per_pass,
    )
    assert_rows(result.drop("text_id"), brute_force.contamination(docs, items))


def test_five_percent_threshold_is_inclusive_and_matches_do_not_span_documents(spark):
    docs = [(1, "x " * 38 + "A-b"), (2, "x " * 39 + "a b"), (3, "x a"), (4, "b x")]
    docs_df = table(spark, docs).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(docs_df, table(spark, [(7, "a b")], ITEMS_SCHEMA))
    assert_rows(
        result["doc_id", "hit_words", "contaminated"],
        [(1, [38, 39], True), (2, [39, 40], False), (3, [], False), (4, [], False)],
    )


def test_handles_empty_inputs(spark):
    no_items_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(no_items_df.drop("text_id"), [(1, 2, [], [], False)])
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
