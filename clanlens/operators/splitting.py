"""Deterministic train/test splits and cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    struct,
    substring,
    to_json,
    when,
)

from clanlens.functions.columns import column

SEED = 202310
TRAIN_PERCENT = 80
FOLDS = 5

SPLIT = "split"
FOLD = "fold"
TRAIN = "train"
TEST = "test"


def with_split(
    df: DataFrame,
    key_col: str,
    train_percent: int = TRAIN_PERCENT,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (0-based, null for test rows).

    Both come from a hash of the key, so rows with the same key stay together regardless of
    partitioning or task retries. A null key is treated as an empty string.
    """
    is_train = _hash_key(key_col, f"{seed}:") % 100 < train_percent
    fold = _hash_key(key_col, f"fold:{seed}:") % folds
    return df.withColumns(
        {
            SPLIT: when(is_train, TRAIN).otherwise(TEST),
            FOLD: when(is_train, fold.cast("int")),
        }
    )


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows from the output of `with_split`."""
    return df.filter(col(SPLIT) == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the test rows from the output of `with_split`."""
    return df.filter(col(SPLIT) == TEST)


def train_test_split(
    df: DataFrame,
    key_col: str | None = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint train and test sets by ``key_col``, or by the whole row if omitted."""
    split_key = column(key_col) if key_col else to_json(struct("*"))
    split_df = with_split(
        df.withColumn("_key", split_key), "_key", train_percent, seed=seed
    )
    temp_cols = ("_key", SPLIT, FOLD)
    return get_train_rows(split_df).drop(*temp_cols), get_test_rows(split_df).drop(
        *temp_cols
    )


def scope_name(fold: int | None) -> str:
    """Return the report label for a fold, or for the test set if ``fold`` is None."""
    return TEST if fold is None else f"{FOLD}{fold}"


def _hash_key(key_col: str, salt: str) -> Column:
    """Return the first 32 bits of the salted key's MD5, which any SQL engine can reproduce."""
    digest = md5(concat_ws("", lit(salt), column(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
