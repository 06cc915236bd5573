"""Python and NumPy reference implementations of computations that SQL cannot express."""

import re
from collections import Counter
from decimal import Decimal

import numpy as np

from clanlens.definitions import load_sql_definitions
from clanlens.schema import CLAN_SPEC, PREDICTORS
from tests.support import run_sql


def lenient_int(text):
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text, re.ASCII
    ):
        return None
    value = int(Decimal(text.strip()))
    return value if -(2**31) <= value < 2**31 else None


def typed_clans(data_dir):
    """Return the typed clans as a pandas DataFrame with split, fold, raw_type and clan_location."""
    sql = load_sql_definitions()
    query = f"""
        SELECT * FROM ({sql["typed_clans"]})
        POSITIONAL JOIN (SELECT split, fold FROM ({sql["train_test_split"]}))
        POSITIONAL JOIN (SELECT clan_type AS raw_type, clan_location FROM clans)"""
    return run_sql(data_dir, query).to_pandas()


def fills(pdf):
    means = pdf[list(CLAN_SPEC.columns)].mean()
    modes = {name: means[name] > 0.5 for name in CLAN_SPEC.flags}
    return {name: int(modes.get(name, mean)) for name, mean in means.items()}


def imputed_train_test_split(pdf, fold=None):
    """Return the training and held-out sets, both imputed with training set statistics."""
    held_out = pdf.split == "test" if fold is None else pdf.fold == fold
    train_pdf = pdf[(pdf.split == "train") & ~held_out]
    return train_pdf.fillna(fills(train_pdf)), pdf[held_out].fillna(fills(train_pdf))


def design_matrix(pdf, columns=PREDICTORS):
    """Return the given columns as a matrix with a leading intercept column."""
    return np.column_stack([np.ones(len(pdf)), pdf[list(columns)].to_numpy(float)])


def least_squares(x, y):
    return np.linalg.lstsq(x, np.asarray(y, float), rcond=None)[0]


def rmse(x, y, coefs):
    return float(np.sqrt(np.mean((x @ coefs - np.asarray(y, float)) ** 2)))


def proximal_descent(x, residual_fn, l1, l2, ddof, steps=5000):
    """Minimise an elastic-net objective on standardised features by proximal gradient descent."""
    mean = x[:, 1:].mean(axis=0)
    scale = x[:, 1:].std(axis=0, ddof=ddof)
    z = np.column_stack([x[:, 0], (x[:, 1:] - mean) / scale])
    step_size = 1 / (np.linalg.norm(z, 2) ** 2 / len(z) + l2)
    beta = np.zeros(z.shape[1])
    for _ in range(steps):
        beta = beta - step_size * (
            z.T @ residual_fn(z @ beta) / len(z) + l2 * np.append(0, beta[1:])
        )
        beta[1:] = np.sign(beta[1:]) * np.maximum(abs(beta[1:]) - step_size * l1, 0)
    return np.append(beta[0] - (beta[1:] / scale) @ mean, beta[1:] / scale)


def elastic_net(x, y, reg, l1_ratio):
    y = np.asarray(y, float)
    l1 = reg * l1_ratio
    l2 = reg * (1 - l1_ratio) / y.std()
    return proximal_descent(x, lambda y_pred: y_pred - y, l1, l2, ddof=0)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def logistic(x, y, reg=0.0, l1_ratio=0.0):
    y = np.asarray(y, float)
    l1, l2 = reg * l1_ratio, reg * (1 - l1_ratio)
    return proximal_descent(x, lambda log_odds: sigmoid(log_odds) - y, l1, l2, ddof=1)


def logistic_objective(x, y, coefs, l2=0.0):
    beta = coefs[1:] * x[:, 1:].std(axis=0, ddof=1)
    return (
        np.mean(np.logaddexp(0, x @ coefs) - np.asarray(y) * (x @ coefs))
        + l2 * (beta @ beta) / 2
    )


def multinomial_probabilities(x, labels, x_new, steps=5000):
    """Fit a multinomial model by maximum likelihood and return class probabilities for x_new."""
    mean = np.append(0, x[:, 1:].mean(axis=0))
    scale = np.append(1, x[:, 1:].std(axis=0))
    z = (x - mean) / scale
    one_hot = np.eye(max(labels) + 1)[labels]
    weights = np.zeros((z.shape[1], one_hot.shape[1]))

    def predict_proba(features):
        odds = np.exp(features @ weights)
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(steps):
        weights -= z.T @ (predict_proba(z) - one_hot) / np.linalg.norm(z.T @ z, 2)
    return predict_proba((x_new - mean) / scale)


def weighted_f1(labels, predictions):
    actual = Counter(labels)
    predicted = Counter(predictions)
    correct = Counter(
        label for label, pred in zip(labels, predictions) if label == pred
    )
    return sum(
        n * 2 * correct[c] / (n + predicted[c]) for c, n in actual.items()
    ) / len(labels)


def frequency_ranks(values):
    counts = Counter(int(value) for value in values)
    ordered = sorted(counts, key=lambda value: (-counts[value], str(value)))
    return {value: rank for rank, value in enumerate(ordered)}


def hash_slot(text, num_buckets=1024):
    """Return the 32-bit x86 MurmurHash3 of the text (seed 42), modulo the number of buckets."""

    def rotate_left(word, bits):
        word &= 0xFFFFFFFF
        return (word << bits | word >> 32 - bits) & 0xFFFFFFFF

    data, state = text.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64
    state = (state ^ len(data)) & 0xFFFFFFFF
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state % num_buckets
