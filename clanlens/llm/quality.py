"""Text quality scoring with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from clanlens.llm.convnet import CHUNK_BYTES, ByteConvNet, chunks_of, train
from clanlens.llm.texts import Columns, select_documents, map_texts, text_id

_HIGH_CONFIDENCE = 0.999


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. Its weights (170 kB) are shipped with each scoring job."""

    net: ByteConvNet

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 8000,
        max_chunks: int = 8,
        steps: int = 600,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train a classifier on a binary column of ``labels``, joined to ``docs`` on ``doc_id``.

        Training uses a hash-based sample of at most ``max_rows`` labelled texts, with at most
        ``max_chunks`` evenly spaced chunks from each (12 MB by default). The result is
        deterministic for a given input and seed, regardless of partitioning.

        Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. If only
        one class remains, the model predicts it for every text. If no labels remain, there is no
        evidence of low quality, so every text scores high.
        """
        sample_order = xxhash64(lit(seed), "doc_id")
        sampled_labels = (
            labels.select(
                col("doc_id").cast("bigint"), col(label).cast("double").alias("y")
            )
            .filter(col("doc_id").isNotNull() & col("y").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("y").alias("y"))
            .filter(col("y").isin(0, 1))
            .join(select_documents(docs).select("doc_id").distinct(), "doc_id", "semi")
            .orderBy(sample_order)
            .limit(max_rows)
        )

        def sample_chunks(texts: list[bytes]) -> Columns:
            return {
                "chunks": [
                    _sample_chunks_evenly(chunks_of(text), max_chunks).tobytes()
                    for text in texts
                ]
            }

        labelled = select_documents(docs).join(broadcast(sampled_labels), "doc_id")
        examples = map_texts(labelled, sample_chunks, "chunks binary").distinct()
        table = examples.orderBy(sample_order, "chunks").limit(max_rows).toArrow()
        y = table["y"].to_numpy()
        if y.all() or not y.any():
            constant_score = _HIGH_CONFIDENCE if y.all() else 1 - _HIGH_CONFIDENCE
            return cls(
                ByteConvNet.untrained(np.random.default_rng(seed), constant_score)
            )
        chunked_texts = [
            np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
            for chunks in table["chunks"].to_pylist()
        ]
        return cls(train(chunked_texts, y, steps, seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_id`` and ``score`` (the probability of label 1) for each row.

        The score is computed from the full text and depends on nothing else. Null text is scored
        as empty text. No shuffle is required.
        """
        net = self.net
        rows = select_documents(docs).select("doc_id", text_id(), "text")
        return map_texts(
            rows, lambda texts: {"score": net.probabilities(texts)}, "score double"
        )


def _sample_chunks_evenly(chunks: np.ndarray, max_chunks: int) -> np.ndarray:
    """Return the middle chunk from each of up to ``max_chunks`` equal segments."""
    count = min(len(chunks), max_chunks)
    return chunks[(2 * np.arange(count) + 1) * len(chunks) // (2 * count)]
