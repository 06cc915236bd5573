import os

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from clanlens.llm.bpe import BytePairEncoding
from clanlens.llm.workspace import Workspace
from tests.llm import brute_force, made_up
from tests.llm.made_up import replace_words, make_prose, table
from tests.support import assert_rows, physical_plan, rows_of

CLEAN_DOCS = [(doc_id, make_prose(doc_id, 150)) for doc_id in range(60)]
LOW_QUALITY_DOCS = [
    (doc_id, "### ".join(made_up.words(doc_id, 90))) for doc_id in range(60, 80)
]
BENCHMARK_ITEM = make_prose(500, 30)
INJECTED_DOCS = [
    (80, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
    (None, CLEAN_DOCS[2][1]),
    (81, replace_words(CLEAN_DOCS[3][1], 1, 3)),
    (82, f"{make_prose(82, 100)} {BENCHMARK_ITEM}"),
]


def write_data_dir(spark, output_dir, docs):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": table(spark, docs),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
    )


def test_encodes_exactly_the_clean_documents(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert_rows(
        result["doc_id", "token_ids", "n_tokens"], brute_force.token_ids(CLEAN_DOCS)
    )
    digests = [(doc_id, brute_force.sha256(text)) for doc_id, text in CLEAN_DOCS]
    assert_rows(result["doc_id", "decoded_sha256"], digests)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_schema_and_row_values_on_edge_cases(
    spark, data_dir, name
):
    docs = made_up.edge_case_docs()
    input_df = table(spark, docs)
    expected_ids = {
        "exact_dedup": [
            row[0] for row in brute_force.exact_duplicate_groups(docs) if row[3]
        ],
        "minhash_near_dedup": [
            None,
            None,
            -8,
            0,
            1,
            2,
            3,
            5,
            5,
            10,
            11,
            12,
            13,
            14,
            2**62,
        ],
        "decontamination": [doc_id for doc_id, _ in docs],
    }

    result = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)

    assert result.dtypes == input_df.dtypes and set(rows_of(result)) <= set(
        rows_of(input_df)
    )
    if name in expected_ids:
        assert_rows(result.select("doc_id"), zip(expected_ids[name]))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_limits_arrow_batch_size_on_large_partition(
    spark, data_dir, monkeypatch, name
):
    text = CLEAN_DOCS[0][1]
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    n_copies = 6_000_000 // len(text)
    original_value = spark.conf.get(conf_key)
    docs_df = (
        spark.range(n_copies, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", lit(text))
    )
    map_in_arrow = type(docs_df).mapInArrow

    def map_with_size_check(df, function, schema):
        def check_batch_size(batch):
            if batch.nbytes > 3_000_000:
                raise ValueError(f"A batch holds {batch.nbytes} bytes")
            return batch

        return map_in_arrow(
            df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_size_check)

    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)

    assert result.count() == (1 if name.endswith("dedup") else n_copies)
    assert spark.conf.get(conf_key) == original_value


def test_encode_and_decode_workers_are_not_chained_in_one_task(
    spark, data_dir, monkeypatch
):
    original_decode = BytePairEncoding.decode
    plans = []

    def capture_plan_and_decode(encoding, encoded_df):
        plans.append(physical_plan(encoded_df))
        return original_decode(encoding, encoded_df)

    monkeypatch.setattr(BytePairEncoding, "decode", capture_plan_and_decode)

    assert corpus_pipeline.encode(
        spark, table(spark, CLEAN_DOCS), data_dir
    ).count() == len(CLEAN_DOCS)
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_workspace_deletes_only_temporary_tables_on_error(spark):
    with pytest.raises(KeyError), Workspace(spark, "test") as workspace:
        retained_df = workspace.store(spark.range(3))
        temp_df = workspace.store(spark.range(4))
        workspace.keep(retained_df)
        raise KeyError
    assert retained_df.count() == 3
    assert not any(
        os.path.exists(path.removeprefix("file:")) for path in temp_df.inputFiles()
    )
