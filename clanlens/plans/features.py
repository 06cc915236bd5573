"""Jobs that split the clans into train and test sets and encode their columns as features."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clanlens.functions.columns import count_nulls
from clanlens.operators import vectors
from clanlens.operators.cleaning import cast_int, typed_histogram, to_typed_table
from clanlens.operators.encoding import FeatureEncoder
from clanlens.operators.hashing import (
    HASHED_FEATURES,
    count_hash_collisions,
    hash_features,
)
from clanlens.operators.imputation import (
    FillValues,
    fill_missing,
    compute_fills_and_imputed_histogram,
    fills_from_table,
    fills_to_table,
    validate_fill_values,
)
from clanlens.operators.indexing import CategoryIndex, build_value_index
from clanlens.operators.profiling import HIGH_CARDINALITY
from clanlens.operators.scaling import compute_fills_and_scaling
from clanlens.operators.splitting import SPLIT, get_train_rows, with_split
from clanlens.operators.vectors import FEATURES, unpack_vector
from clanlens.plans.inputs import (
    read_distinct_updates,
    read_raw_clans,
    read_clans_with_split,
)
from clanlens.reporting import log_table
from clanlens.runtime import materialize, resolve_output_dir
from clanlens.schema import (
    CLAN_SPEC,
    CLAN_TYPE,
    FAMILY_FRIENDLY,
    LOCATION,
    MEASURES,
    MEMBER_TROPHIES,
    PREDICTOR_SPEC,
    PREDICTORS,
    TAG,
    TRAIT_SPEC,
    TRAITS,
)
from clanlens.sources.store import Parts, TableStore
from clanlens.sources.tables import read_table
from clanlens.spec import TableSpec

# High-cardinality columns (tens of thousands of distinct values), then categorical columns.
SCORES = ("clan_points", "clan_builder_base_points", "clan_versus_points")
NAMED_CATEGORIES = ("war_frequency", "clan_war_league", "capital_league", LOCATION)
LEVELS = ("clan_level", "required_townhall_level")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clan to the train or test set (80/20), and each training row to a fold."""
    return with_split(read_raw_clans(spark, data_dir).select(TAG), TAG)


def category_index_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the frequency-ordered value index for each cleaned predictor."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "category_index_labels")
    )
    _, counts_df = compute_fills_and_imputed_histogram(
        read_raw_clans(spark, data_dir), PREDICTOR_SPEC
    )
    store.replace({"dictionaries": build_value_index(counts_df)})
    return store.read("dictionaries")


def index_categories_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode update categories with an index fitted on the export, dropping unmatched rows."""
    clans_df = cast_int(read_raw_clans(spark, data_dir), LEVELS)
    index = CategoryIndex.fit(clans_df, NAMED_CATEGORIES + LEVELS)
    updates_df = read_table(spark, data_dir, "clan_updates").select(
        "update_id", *index.sizes
    )
    return index.transform(updates_df, unseen="skip").select(
        "update_id", *index.output_columns
    )


def index_categories_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode update traits with an index fitted on the export.

    Null and unseen values share one extra index.
    """
    counts_df = materialize(
        typed_histogram(read_raw_clans(spark, data_dir), TRAIT_SPEC)
    )
    index = CategoryIndex.from_histogram(counts_df, TRAITS)
    updates_df = read_table(spark, data_dir, "clan_updates").select(
        "update_id", *TRAITS
    )
    return index.transform(updates_df, unseen="keep").select(
        "update_id", *index.output_columns
    )


def hash_features_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each clan's three scores into a sparse vector as numeric features."""
    clans_df = cast_int(read_raw_clans(spark, data_dir).select(TAG, *SCORES), SCORES)
    return _unpack_hashed_features(hash_features(clans_df, SCORES))


def hash_features_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each clan's location and scores as categorical features, without fitting an index."""
    clans_df = cast_int(
        read_raw_clans(spark, data_dir).select(TAG, LOCATION, *SCORES), SCORES
    )
    return _unpack_hashed_features(
        hash_features(clans_df, [LOCATION, *SCORES], categorical=True)
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location and score values that share each hash slot."""
    return count_hash_collisions(
        cast_int(read_raw_clans(spark, data_dir), SCORES), [LOCATION, *SCORES]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete update's family-friendly flag and measures into a double array."""
    updates_df = read_table(spark, data_dir, "clan_updates")
    assembled_df = vectors.assemble_features(updates_df, [FAMILY_FRIENDLY, *MEASURES])
    return assembled_df.select(
        "update_id", vector_to_array(col(FEATURES)).alias(FEATURES)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert imputed predictors to z-scores using the training mean and standard deviation."""
    train_df = get_train_rows(with_split(read_raw_clans(spark, data_dir), TAG))
    fills, scaling = compute_fills_and_scaling(train_df, PREDICTOR_SPEC)
    imputed_df = fill_missing(
        read_clans_with_split(spark, data_dir, PREDICTOR_SPEC), fills
    )
    return scaling.transform(imputed_df).select(TAG, SPLIT, *scaling.output_columns)


def model_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    predictors: Sequence[str] = PREDICTORS,
    threshold: int = HIGH_CARDINALITY,
) -> DataFrame:
    """Write the train and test feature vectors, along with their fill values and encoder.

    Fill values, per-column encoding choices and category indexes are computed in one pass over
    the training set. The 'features' table is partitioned into ``split=train`` and ``split=test``.
    Both partitions are returned, with the vector unpacked.
    """
    CLAN_SPEC.check_features(predictors)
    spec = CLAN_SPEC.only(CLAN_TYPE, *predictors, MEMBER_TROPHIES)
    store = TableStore(spark, resolve_output_dir(spark, out_dir, "model_features"))
    fills, encoder = fit_encoding(
        read_raw_clans(spark, data_dir), spec, predictors, threshold
    )

    imputed_df = fill_missing(read_clans_with_split(spark, data_dir, spec), fills)
    columns = [TAG, SPLIT, CLAN_TYPE, MEMBER_TROPHIES, FEATURES]
    writer = encoder.to_vector(imputed_df).select(columns).write.partitionBy(SPLIT)
    store.replace({"features": writer, **_encoding_tables(spark, fills, encoder)})
    return unpack_vector(store.read("features").select(columns))


def encode_updates_saved_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Encode each update using the feature vector layout saved by `model_features`.

    ``features_dir`` is that job's output directory, and the updates are the only other input. If
    it has no fill values and encoder yet, they are first fitted on the export and saved there.
    """
    updates_df = read_distinct_updates(spark, data_dir)
    store = TableStore(spark, resolve_output_dir(spark, features_dir, "model_features"))
    if not store.exists():
        fills, encoder = fit_encoding(read_raw_clans(spark, data_dir), PREDICTOR_SPEC)
        store.replace(_encoding_tables(spark, fills, encoder))
    encoded_df = encode_with_saved_features(updates_df, store.root)
    return unpack_vector(
        encoded_df.select("update_id", TAG, "n_filled", "n_unseen", FEATURES)
    )


def fit_encoding(
    raw_df: DataFrame,
    spec: TableSpec,
    predictors: Sequence[str] = PREDICTORS,
    threshold: int = HIGH_CARDINALITY,
) -> tuple[FillValues, FeatureEncoder]:
    """Compute the spec's fill values and fit the encoder in one pass over the training set."""
    fills, counts_df = compute_fills_and_imputed_histogram(
        get_train_rows(with_split(raw_df, TAG)), spec
    )
    validate_fill_values(fills, predictors)
    index = CategoryIndex.from_histogram(counts_df, predictors, max_values=threshold)
    encoder = FeatureEncoder(tuple(predictors), index)
    log_table("Encoding of the predictors", encoder.routing(raw_df.sparkSession))
    return fills, encoder


def encode_with_saved_features(raw_df: DataFrame, features_dir: str) -> DataFrame:
    """Add a feature vector to new rows using the fill values and encoder from `model_features`.

    ``n_filled`` and ``n_unseen`` count each row's imputed values and unseen categories.
    """
    store = TableStore(raw_df.sparkSession, features_dir)
    encoder = FeatureEncoder.load(store)
    fills = fills_from_table(store.read("fills"))
    spec = CLAN_SPEC.only(*encoder.predictors)
    passthrough_cols = [
        name for name in raw_df.columns if name not in (spec.key, *spec.columns)
    ]
    typed_df = to_typed_table(raw_df, spec, keep=passthrough_cols).withColumn(
        "n_filled", count_nulls(spec.columns)
    )
    imputed_df = fill_missing(typed_df, {name: fills[name] for name in spec.columns})
    return encoder.to_vector(imputed_df, unseen_column="n_unseen")


def _encoding_tables(
    spark: SparkSession, fills: FillValues, encoder: FeatureEncoder
) -> Parts:
    return {"fills": fills_to_table(spark, fills), **encoder.to_tables(spark)}


def _unpack_hashed_features(hashed_df: DataFrame) -> DataFrame:
    return unpack_vector(hashed_df, HASHED_FEATURES).select(TAG, "slots", "slot_values")
