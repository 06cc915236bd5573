from collections import Counter, defaultdict
from math import nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import StringIndexer

from clanlens import TableSpec
from clanlens.functions.vectors import dense_vector
from clanlens.operators.encoding import FeatureEncoder
from clanlens.operators.hashing import hash_features, get_hash_slot
from clanlens.operators.indexing import CategoryIndex
from clanlens.operators.scaling import Scaling
from clanlens.operators.vectors import (
    assemble_features,
    get_slot_names,
    unpack_vector,
    extract_vector_slot,
)
from clanlens.plans import features
from clanlens.plans.inputs import read_raw_clans
from clanlens.schema import LOCATION, PREDICTORS, TAG
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe
from tests import brute_force
from tests.brute_force import hash_slot
from tests.support import assert_rows, physical_plan, rows_of, run_sql


def to_sparse_entries(slot_values):
    slots = sorted(slot for slot, value in slot_values.items() if value)
    return slots, [float(slot_values[slot]) for slot in slots]


def load_hashing_inputs(data_dir):
    """Yield each clan's tag with its non-null location and scores, keyed by column name."""
    for row in run_sql(data_dir, "FROM clans").to_pylist():
        values = {name: brute_force.lenient_int(row[name]) for name in features.SCORES}
        values[LOCATION] = row[LOCATION]
        yield row[TAG], {
            name: value for name, value in values.items() if value is not None
        }


@pytest.fixture(scope="module")
def index(spark):
    return CategoryIndex.fit(
        create_local_dataframe(spark, zip([7, 7, 7, 2, 10, None]), "x int"), ["x"]
    )


class TestIndexing:
    @pytest.mark.parametrize(
        "max_bytes", [10_000, 60, 0], ids=["broadcast", "split", "shuffled"]
    )
    def test_unseen_and_null_values_are_kept_or_skipped(self, spark, index, max_bytes):
        input_df = create_local_dataframe(spark, zip([7, 2, 2, 10, 99, None]), "x int")
        expected_seen = [(7, 0), (10, 1), (2, 2), (2, 2)]

        indexed_df = index.transform(input_df, "keep", max_bytes)

        assert ("SortMergeJoin" in physical_plan(indexed_df)) == (max_bytes < 10_000)
        assert_rows(indexed_df, [*expected_seen, (99, 3), (None, 3)])
        assert_rows(index.transform(input_df, "skip", max_bytes), expected_seen)

    @pytest.mark.parametrize("second", ["int(-1 - id % 5)", "string(1 + id % 5)"])
    def test_all_columns_share_one_broadcast(self, spark, second):
        df = spark.range(15).selectExpr("int(id % 3) AS a", f"{second} AS b")
        indexed_df = CategoryIndex.fit(df, ["a", "b"]).transform(df)
        assert all(
            row[2:] == (row.a, abs(int(row.b)) - 1) for row in indexed_df.collect()
        )
        assert "ReusedExchange" in physical_plan(indexed_df)

    def test_indexes_match_mllib_string_indexer(self, spark):
        df = spark.range(500).selectExpr("hash(id) % 60 AS x")
        expected_df = (
            StringIndexer(inputCol="x", outputCol="x_index").fit(df).transform(df)
        )
        assert rows_of(CategoryIndex.fit(df, ["x"]).transform(df)) == rows_of(
            expected_df
        )


class TestHashing:
    def test_tokens_hash_to_expected_slots(self, spark):
        expected = {
            "score": 471,
            "score=5": 696,
            "score=900": 779,
            "tier=x": 794,
            "tier=y": 751,
        }
        assert {token: get_hash_slot(token) for token in expected} == expected
        assert {token: hash_slot(token) for token in expected} == expected

    def test_colliding_numeric_values_are_summed_and_may_cancel(self, spark):
        df = create_local_dataframe(
            spark, [(1, 2), (3, -3), (None, None)], "a int, b int"
        )
        hashed_df = unpack_vector(
            hash_features(df, ["a", "b"], slots=1, output="features")
        )
        assert_rows(
            hashed_df.select("slots", "slot_values"), [([0], [3.0]), ([], []), ([], [])]
        )

    def test_numeric_job(self, spark, awkward_dir):
        expected = [
            (
                tag,
                *to_sparse_entries(
                    {hash_slot(name): values.get(name) for name in features.SCORES}
                ),
            )
            for tag, values in load_hashing_inputs(awkward_dir)
        ]
        assert_rows(features.hash_features_numeric(spark, awkward_dir), expected)

    def test_categorical_job(self, spark, awkward_dir):
        expected = [
            (
                tag,
                *to_sparse_entries(
                    Counter(
                        hash_slot(f"{name}={value}") for name, value in values.items()
                    )
                ),
            )
            for tag, values in load_hashing_inputs(awkward_dir)
        ]
        assert_rows(features.hash_features_categorical(spark, awkward_dir), expected)

    def test_collision_report(self, spark, awkward_dir):
        tokens_by_slot = defaultdict(Counter)
        for _, values in load_hashing_inputs(awkward_dir):
            for name, value in values.items():
                tokens_by_slot[hash_slot(f"{name}={value}")][f"{name}={value}"] += 1
        expected = [
            (slot, 0, 0, None, None)
            for slot in range(1024)
            if slot not in tokens_by_slot
        ]
        for slot, counts in tokens_by_slot.items():
            top_token = max(sorted(counts), key=counts.get)
            expected.append(
                (
                    slot,
                    len(counts),
                    counts.total(),
                    top_token,
                    counts[top_token] / counts.total(),
                )
            )
        assert_rows(features.hash_collision_report(spark, awkward_dir), expected)


class TestVectors:
    @pytest.fixture
    def table(self, spark):
        return create_local_dataframe(
            spark, [(a, 5) for a in (1.9, 2.9, 3.9, None, nan)], "a double, b int"
        )

    def test_assembly_skips_incomplete_rows_and_deduplicates_columns(self, table):
        vectors_df = assemble_features(table, ["a", "b", "a"])
        assert get_slot_names(vectors_df) == ["a", "b"]
        assert rows_of(extract_vector_slot(vectors_df, 0).select("slot_value")) == [
            (1,),
            (2,),
            (3,),
        ]

    def test_rejects_out_of_range_slot(self, table):
        with pytest.raises(ValueError, match="no slot 2"):
            extract_vector_slot(assemble_features(table, ["a", "b"]), 2)
        with pytest.raises(SparkRuntimeException, match="no slot 1"):
            extract_vector_slot(
                table.withColumn("features", dense_vector(["b"])), 1
            ).collect()

    def test_constant_column_scales_to_zero(self, table):
        complete_df = table.dropna()
        scaled_df = Scaling.fit(complete_df, ["a", "b"]).transform(complete_df)
        assert_rows(
            scaled_df.select("a_z", "b_z"), [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
        )


class TestModelFeatures:
    @pytest.mark.parametrize(
        "threshold", [60, 10_000], ids=["some hashed", "none hashed"]
    )
    def test_encoding_is_fit_on_training_rows_and_reproducible_after_reload(
        self, spark, awkward_dir, tmp_path, threshold
    ):
        train, test = brute_force.imputed_train_test_split(
            brute_force.typed_clans(awkward_dir)
        )
        ranks = {name: brute_force.frequency_ranks(train[name]) for name in PREDICTORS}
        indexed_columns = [name for name in PREDICTORS if len(ranks[name]) <= threshold]
        expected = []
        for row in [*train.to_dict("records"), *test.to_dict("records")]:
            vector = [row[name] for name in PREDICTORS]
            vector += [
                ranks[name].get(row[name], len(ranks[name])) for name in indexed_columns
            ]
            slot_values = Counter(dict(enumerate(vector)))
            for name in set(PREDICTORS) - set(indexed_columns):
                slot_values[len(vector) + hash_slot(name)] += row[name]
            passthrough = [
                row[name]
                for name in (TAG, "split", "clan_type", "mean_member_trophies")
            ]
            expected.append(
                (*passthrough, len(vector) + 1024, *to_sparse_entries(slot_values))
            )

        result = features.model_features(
            spark, awkward_dir, str(tmp_path), threshold=threshold
        )
        reencoded_df = features.encode_with_saved_features(
            read_raw_clans(spark, awkward_dir), str(tmp_path)
        )

        assert_rows(result, expected)
        [features_path] = TableStore(spark, tmp_path).paths("features")
        assert spark.read.parquet(f"{features_path}/split=test").count() == len(test)
        columns = [TAG, "width", "slots", "slot_values"]
        assert rows_of(unpack_vector(reencoded_df).select(columns)) == rows_of(
            result.select(columns)
        )

    @pytest.mark.parametrize(
        "leak", [TAG, "clan_type", "clan_type_index", "mean_member_level"]
    )
    def test_rejects_key_label_and_targets_as_predictors(
        self, spark, awkward_dir, leak
    ):
        with pytest.raises(ValueError, match=f"cannot be features: {leak}"):
            features.model_features(spark, awkward_dir, predictors=["war_wins", leak])

    def test_column_encoding_contains_all_nonzero_vector_values(self, spark):
        df = spark.range(1, 40).selectExpr(
            "id", "id % 3 AS few", "id * 2 AS a", "id * 5 AS b"
        )
        spec = TableSpec("id", measures=("few", "a", "b"))
        encoder = FeatureEncoder.fit(df, spec, threshold=3)

        vector_values_df = unpack_vector(encoder.to_vector(df)).select("slot_values")
        encoded_rows = encoder.to_columns(df).select(encoder.column_names()).collect()

        assert (encoder.indexed, encoder.hashed) == (["few"], ["a", "b"])
        assert_rows(
            vector_values_df,
            [([value for value in row if value],) for row in encoded_rows],
        )
