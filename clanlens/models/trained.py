"""A persistable model bundled with the preprocessing needed to score raw rows in a later run."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from clanlens.functions.columns import count_nulls, quoted
from clanlens.models.binning import Edges
from clanlens.models.boosting import BoostedModel
from clanlens.models.forest import ForestModel, Grove
from clanlens.models.learner import Model
from clanlens.models.linear import LinearModel
from clanlens.models.logistic import LogisticModel
from clanlens.models.trees import NODE, Tree
from clanlens.operators.cleaning import cast_int, encode_flags, require_columns
from clanlens.operators.encoding import FeatureEncoder
from clanlens.operators.imputation import FillValues, fill_missing
from clanlens.operators.scaling import Scaling
from clanlens.sources.store import Parts, TableStore
from clanlens.sources.tables import create_local_dataframe
from clanlens.spec import TableSpec

_SCHEMA = """key string,
    predictors array<struct<name: string, flag_text: string, fill_value: int>>,
    is_encoded boolean,
    scaling array<struct<name: string, mean: double, deviation: double>>,
    features array<string>, kind string, terms array<double>"""
_TREE_SCHEMA = "position int, nodes binary, subsets binary"


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline: table spec, fill values, encoder, scaling and model.

    Without an encoder or scaling, the model uses the imputed predictors directly.
    """

    spec: TableSpec
    fills: FillValues
    model: Model
    encoder: FeatureEncoder | None = None
    scaling: Scaling | None = None

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Clean the predictors, count their nulls as ``n_filled``, and add the model's outputs.

        Rows are scored independently and never dropped, so ``raw_df`` may be a streaming
        DataFrame. Raises ValueError if a predictor column is missing.
        """
        require_columns(raw_df, self.spec.predictors)
        spec = self.spec.only(*self.spec.predictors)
        return self.score_typed(
            cast_int(encode_flags(raw_df, spec.flags), spec.measures)
        )

    def score_typed(self, typed_df: DataFrame) -> DataFrame:
        """Like `score`, for rows whose predictors are already nullable integers."""
        predictors = self.spec.predictors
        counted_df = typed_df.withColumn("n_filled", count_nulls(predictors))
        features_df = fill_missing(
            counted_df, {name: self.fills[name] for name in predictors}
        )
        if self.encoder:
            features_df = self.encoder.to_columns(features_df)
        if self.scaling:
            features_df = self.scaling.transform(features_df)
        scored_df = self.model.score(features_df)
        derived_cols = set(features_df.columns) - set(counted_df.columns)
        return scored_df.select(
            *(quoted(name) for name in scored_df.columns if name not in derived_cols)
        )

    def save(self, store: TableStore) -> None:
        """Atomically overwrite the store's contents with this pipeline."""
        flags = self.spec.flags
        scaling_stats = self.scaling.spreads if self.scaling else {}
        kind, terms, tree_parts = _serialize_model(store.spark, self.model)
        row = (
            self.spec.key,
            [
                (name, flags.get(name), self.fills[name])
                for name in self.spec.predictors
            ],
            self.encoder is not None,
            [(name, *stats) for name, stats in scaling_stats.items()],
            self.model.features,
            kind,
            terms,
        )
        parts: Parts = {
            "model": create_local_dataframe(store.spark, [row], _SCHEMA),
            **tree_parts,
            **(self.encoder.to_tables(store.spark) if self.encoder else {}),
        }
        store.replace(parts)

    @classmethod
    def load(cls, store: TableStore) -> "TrainedModel":
        """Load the pipeline most recently saved to the store."""
        model_row = store.read("model").first()
        flags = {
            name: text for name, text, _ in model_row.predictors if text is not None
        }
        measures = tuple(name for name, text, _ in model_row.predictors if text is None)
        scaling_stats = {
            name: (mean, stddev) for name, mean, stddev in model_row.scaling
        }
        return cls(
            spec=TableSpec(model_row.key, flags, measures),
            fills={name: fill_value for name, _, fill_value in model_row.predictors},
            model=_load_model(store, model_row),
            encoder=FeatureEncoder.load(store) if model_row.is_encoded else None,
            scaling=Scaling(scaling_stats) if scaling_stats else None,
        )


def _serialize_model(
    spark: SparkSession, model: Model
) -> tuple[str, list[float], Parts]:
    """Return the model's kind, its intercept and coefficients, and the tables storing its trees."""
    if isinstance(model, ForestModel):
        rows = [
            (grove_id, grove.depth, grove.bins, i, nodes.tobytes(), subsets)
            for grove_id, grove in enumerate(model.groves)
            for i, (nodes, subsets) in enumerate(grove.trees)
        ]
        trees_df = create_local_dataframe(
            spark, rows, f"grove int, depth int, bins int, {_TREE_SCHEMA}"
        )
        return (
            "forest",
            [],
            {"trees": trees_df, "edges": _edge_table(spark, model.edges)},
        )
    if isinstance(model, BoostedModel):
        rows = [
            (i, nodes.tobytes(), subsets)
            for i, (nodes, subsets) in enumerate(model.trees)
        ]
        trees_df = create_local_dataframe(spark, rows, _TREE_SCHEMA)
        return (
            "boosting",
            [],
            {"trees": trees_df, "edges": _edge_table(spark, model.edges)},
        )
    if isinstance(model, LogisticModel):
        return "logistic", [value for _, value in model.log_odds.terms()], {}
    return "linear", [value for _, value in model.terms()], {}


def _load_model(store: TableStore, model_row: Row) -> Model:
    features = tuple(model_row.features)
    if model_row.kind in ("forest", "boosting") and "n_tree_models" in model_row:
        raise ValueError(
            f"The trees in {store.root} have an older format; train the model again"
        )
    if model_row.kind == "forest":
        by_grove = groupby(sorted(store.read("trees").collect()), lambda row: row[:3])
        groves = [
            Grove(tuple(map(_deserialize_tree, rows)), *limits)
            for (_, *limits), rows in by_grove
        ]
        return ForestModel(features, tuple(groves), _load_edges(store))
    if model_row.kind == "boosting":
        trees = map(_deserialize_tree, sorted(store.read("trees").collect()))
        return BoostedModel(features, tuple(trees), _load_edges(store))
    linear_model = LinearModel(
        model_row.terms[0], dict(zip(features, model_row.terms[1:]))
    )
    return LogisticModel(linear_model) if model_row.kind == "logistic" else linear_model


def _deserialize_tree(row: Row) -> Tree:
    return np.frombuffer(row.nodes, NODE), bytes(row.subsets)


def _edge_table(spark: SparkSession, edges: Edges) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(edges), "position int, borders array<double>"
    )


def _load_edges(store: TableStore) -> Edges:
    return tuple(
        np.array(bin_edges) for _, bin_edges in sorted(store.read("edges").collect())
    )
