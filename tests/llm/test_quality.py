import numpy as np
import pytest

from clanlens.llm import jobs
from clanlens.llm.convnet import CHUNK_BYTES, FILTER_BYTES, ByteConvNet, chunks_of
from clanlens.llm.quality import QualityClassifier
from tests.llm import brute_force, made_up
from tests.llm.made_up import make_prose, table
from tests.support import assert_rows, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed, n_words=80):
    return "### ".join(made_up.words(seed, n_words))


DOCS = [(n, make_prose(n) if n % 4 else make_low_quality_text(n)) for n in range(80)]
QUALITY_LABELS = [(n, int(n % 4 > 0)) for n in range(80)]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        table(spark, DOCS), table(spark, QUALITY_LABELS, LABELS_SCHEMA), steps=80
    )


@pytest.mark.parametrize("size", [5, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_byte_ngram(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = map(bytes, chunks_of(text))
    chunk_ngrams = {
        ngram for chunk in chunks for ngram in brute_force.ngrams(chunk, FILTER_BYTES)
    }
    assert chunk_ngrams >= set(brute_force.ngrams(text, FILTER_BYTES))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in ByteConvNet.untrained(rng)]
    net = ByteConvNet(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = [make_prose(1).encode(), b"short", b""]
    labels = np.array([1, 0, 1])

    def compute_loss(name, step):
        probs = net._replace(**{name: getattr(net, name) + step}).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in (
        net.gradient(list(map(chunks_of, texts)), labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, grad.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((grad * step).sum(), rel=1e-4)


def test_scores_unseen_texts_without_truncation(spark, classifier):
    texts = [
        make_prose(100, 5000),
        make_low_quality_text(101),
        f"{make_prose(102, 300)} {make_low_quality_text(103, 5000)}",
    ]
    scores = [
        row[2] for row in rows_of(classifier.score(table(spark, enumerate(texts))))
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1


def test_handles_edge_case_and_empty_inputs(spark, classifier):
    docs = made_up.edge_case_docs()
    local_scores = [
        classifier.net.probabilities([(text or "").encode()])[0] for _, text in docs
    ]
    assert all(0 <= score <= 1 for score in local_scores)
    keys = [
        (doc_id, bytes.fromhex(brute_force.sha256(text or ""))[:16])
        for doc_id, text in docs
    ]
    expected = [(*key, score) for key, score in zip(keys, local_scores)]
    assert_rows(classifier.score(table(spark, docs)), expected)
    assert classifier.score(table(spark, [])).isEmpty()


def test_fit_ignores_invalid_labels_duplicates_and_row_order(spark, classifier):
    docs = (
        DOCS[::-1]
        + DOCS[:9]
        + [(n, make_low_quality_text(n)) for n in (None, 90, 91, 92)]
    )
    labels = QUALITY_LABELS * 2 + [
        (None, 1),
        (90, None),
        (91, 7),
        (92, 0),
        (92, 1),
        (999, 0),
    ]
    refitted = QualityClassifier.fit(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA), steps=80
    )
    assert all(np.array_equal(*pair) for pair in zip(refitted.net, classifier.net))


@pytest.mark.parametrize(("marks", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    fitted = QualityClassifier.fit(
        table(spark, DOCS), table(spark, marks, LABELS_SCHEMA)
    )
    assert fitted.net.probabilities([b"", b"text"]) == pytest.approx(
        [score] * 2, abs=0.01
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def run_job(name, labels):
        table(spark, DOCS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return rows_of(jobs.quality_classifier(spark, f"{tmp_path}/{name}"))

    baseline = run_job("true", QUALITY_LABELS)
    flipped_labels = [
        (n, label ^ row[1]) for (n, label), row in zip(QUALITY_LABELS, baseline)
    ]
    assert flipped_labels != QUALITY_LABELS
    assert_rows(run_job("flipped", flipped_labels), baseline)
