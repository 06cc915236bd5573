"""Near-duplicate detection: LSH banding generates candidates, and exact Jaccard verifies them.

The pairs within a bucket are never enumerated. Identical texts are first collapsed into one node.
Each bucket member is then compared with the bucket's most central member, which resolves nearly
all buckets with one comparison per member. If the other members still span multiple components,
an exact prefix filter over their shingles finds the remaining edges.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from clanlens.llm.arrays import lengths_to_offsets, to_list_array
from clanlens.llm.components import compose_labels, connected_components, relabel_nodes
from clanlens.llm.salting import salted_join
from clanlens.llm.sketching import (
    band_keys,
    bands_needed,
    shingle_hashes,
    shingle_set,
    compute_sketches,
)
from clanlens.llm.texts import (
    Columns,
    split_into_blocks,
    select_documents,
    map_batches,
    map_texts,
    text_id,
)
from clanlens.llm.workspace import Workspace
from clanlens.operators.joins import filter_by_keys

# Target number of probes per shingle in the first round, and the growth factor for later rounds.
_PROBE_QUOTA = 16
_PARTNERS_PER_SALT = 256
_COMPARISONS_PER_SALT = 1000
_SKETCH_SCHEMA = "n_shingles bigint, buckets array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group near duplicates into connected components and keep the smallest id in each.

    Two texts share an edge if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``similarity``. Words are split on ASCII whitespace, with A to Z lowercased. A text
    with fewer words forms one shingle, and a null or blank text matches nothing. There are no false
    positives, and a pair at the threshold is missed with probability at most ``miss_rate``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id), ``kept`` and
    ``text_id`` for each row. Sharing an id does not create an edge. If a component's smallest id is
    duplicated, or all its ids are null, rows with that id and the smallest ``text_id`` are kept.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must lie above 0 and be at most 1")
    num_bands = bands_needed(similarity, band_rows, miss_rate)

    def sketch_block(texts: list[bytes]) -> Columns:
        hashes, sizes = shingle_hashes(texts, shingle_words)
        keys = band_keys(
            compute_sketches(hashes, sizes, num_bands * band_rows)[sizes > 0], band_rows
        )
        return {
            "n_shingles": sizes,
            "buckets": to_list_array(
                lengths_to_offsets((sizes > 0) * num_bands), keys.ravel()
            ),
        }

    keyed_docs = select_documents(docs).select(
        "doc_id", text_id().alias("node"), "text"
    )
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        # A unique row id lets salting distribute rows that have the same id and text.
        row_id = monotonically_increasing_id()
        rows = workspace.store(
            map_texts(keyed_docs, sketch_block, _SKETCH_SCHEMA).withColumn(
                "row", row_id
            )
        )
        workspace.avoid_small_files(like=rows)
        members = _find_shared_buckets(workspace, rows)
        candidate_texts = filter_by_keys(
            keyed_docs.drop("doc_id"), members.select("node").distinct()
        )
        graph = _SimilarityGraph(
            workspace,
            workspace.store(candidate_texts.distinct()),
            similarity,
            shingle_words,
        )

        graph.link(members.select(col("centre").alias("a"), col("node").alias("b")))
        unresolved = workspace.store(
            _find_unresolved_nodes(
                workspace, graph.labelled(members.filter("node != centre"))
            )
        )
        if not unresolved.isEmpty():
            _link_by_prefix_filter(workspace, graph, unresolved)

        labelled = workspace.store(graph.labelled(rows.drop("buckets")))
        sort_key = struct(col("doc_id").isNull(), "doc_id", "node")
        min_sort_key = F.min(when(col("n_shingles") > 0, sort_key)).alias("first")
        representatives = workspace.store(
            labelled.groupBy("component").agg(min_sort_key, _count())
        )
        workspace.keep(labelled, representatives)
    representative_key = coalesce("first", sort_key)
    return salted_join(
        labelled, representatives, ["component"], counts=representatives
    ).select(
        "doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == sort_key).alias("kept"),
        col("node").alias("text_id"),
    )


class _SimilarityGraph:
    """A graph of distinct texts that tracks connected components as edges are verified."""

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        similarity: float,
        shingle_words: int,
    ):
        self.texts = texts
        self.shingle_words = shingle_words
        self.threshold = Fraction(similarity).limit_denominator(1_000_000)
        self._work = workspace
        self._labels: DataFrame | None = None

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each ``node``."""
        return relabel_nodes(
            df.withColumn("component", col("node")), "component", self._labels
        )

    def link(self, pairs: DataFrame) -> None:
        """Verify each candidate pair (``a``, ``b``) and merge the components of those that match."""
        edges = self._confirm(self._work.store(pairs.filter("a != b").distinct()))
        if self._labels is None:
            self._labels = connected_components(self._work, self._work.store(edges))
            return
        edges = self._work.store(edges)
        if not edges.isEmpty():
            component_edges = relabel_nodes(
                relabel_nodes(edges, "a", self._labels), "b", self._labels
            ).distinct()
            merged_labels = connected_components(
                self._work, self._work.store(component_edges)
            )
            self._labels = self._work.store(compose_labels(self._labels, merged_labels))

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        threshold = self.threshold
        shingle_words = self.shingle_words

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            # Pairs with the same ``a`` are adjacent after the join, so its shingle set is built once.
            get_shingles = lru_cache(2)(lambda text: shingle_set(text, shingle_words))
            for block in split_into_blocks(batches, "text_a"):
                is_similar = []
                for texts in zip(
                    block["text_a"].to_pylist(), block["text_b"].to_pylist()
                ):
                    a, b = map(get_shingles, texts)
                    overlap = len(a & b)
                    is_similar.append(
                        overlap >= threshold * (len(a) + len(b) - overlap)
                    )
                yield block.filter(is_similar)

        joined = pairs
        for side in "ba":
            text = col("text").cast("binary").alias(f"text_{side}")
            texts = self.texts.select(col("node").alias(side), text)
            counts = pairs.groupBy(side).count()
            joined = salted_join(
                joined, texts, [side], "inner", counts, _COMPARISONS_PER_SALT
            )
        return map_batches(joined, filter_similar_pairs, "a binary, b binary")


def _find_shared_buckets(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for each member of a bucket with multiple nodes.

    The centre is the member whose buckets have the largest total size. Among variants of a text,
    it is the closest to the original and therefore the most likely to match the others.
    """
    distinct_nodes = rows.select("node", "buckets").distinct()
    memberships = distinct_nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = workspace.store(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    shared_memberships = salted_join(
        memberships, bucket_sizes, ["bucket"], counts=bucket_sizes
    )
    members = workspace.store(shared_memberships.select("bucket", "node", centrality))
    centre = F.max(struct("company", "node"))["node"].alias("centre")
    centres = workspace.store(members.groupBy("bucket").agg(centre))
    return workspace.store(
        salted_join(members.drop("company"), centres, ["bucket"], counts=bucket_sizes)
    )


def _find_unresolved_nodes(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span more than one component."""
    spans_components = (F.min("component") != F.max("component")).alias("divided")
    buckets = workspace.store(
        members.groupBy("bucket").agg(spans_components, _count()).filter("divided")
    )
    return (
        salted_join(members, buckets, ["bucket"], counts=buckets)
        .select("node")
        .distinct()
    )


def _link_by_prefix_filter(
    workspace: Workspace, graph: _SimilarityGraph, nodes: DataFrame
) -> None:
    """Find all cross-component edges among ``nodes`` and merge the components they connect.

    For each shingle, texts outside its largest component probe all other texts. The probe quota
    starts small and grows each round, because every merge leaves fewer texts outside. Once a text
    has probed a shingle, that index entry is dropped, so the loop terminates without missing a pair.
    """
    entries, quota = (
        workspace.store(_build_prefix_index(workspace, graph, nodes)),
        _PROBE_QUOTA,
    )
    while True:
        entries = workspace.store(_schedule_probes(workspace, graph, entries, quota))
        probe_states = {row.turn for row in entries.select("turn").distinct().collect()}
        if "now" in probe_states:
            graph.link(_find_candidate_pairs(entries, graph.threshold))
        if "later" not in probe_states:
            return
        entries = entries.filter("turn != 'now'").select(
            "shingle", "node", "size", "rest"
        )
        quota *= _PROBE_QUOTA


def _build_prefix_index(
    workspace: Workspace, graph: _SimilarityGraph, nodes: DataFrame
) -> DataFrame:
    """Index each text by its rarest shingles, at least one of which any similar text must share.

    ``rest`` counts the shingles from the current one onwards, rarest first. It bounds the overlap of
    a pair whose rarest shared shingle is this one. Shingles unique to one text count towards the
    prefix but need no index entry.
    """
    shingle_words = graph.shingle_words
    threshold = graph.threshold

    def hash_block(texts: list[bytes]) -> Columns:
        hashes, sizes = shingle_hashes(texts, shingle_words)
        return {
            "size": sizes,
            "shingles": to_list_array(lengths_to_offsets(sizes), hashes.view(np.int64)),
        }

    texts = graph.texts.join(nodes, "node", "semi")
    shingle_sets = workspace.store(
        map_texts(texts, hash_block, "size bigint, shingles array<bigint>")
    )
    shingles = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    counts = workspace.store(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    return (
        salted_join(shingles, counts, ["shingle"], counts=counts)
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .select("shingle", "node", "size", "rest")
        .filter(
            col("rest") * threshold.denominator >= col("size") * threshold.numerator
        )
    )


def _schedule_probes(
    workspace: Workspace, graph: _SimilarityGraph, entries: DataFrame, quota: int
) -> DataFrame:
    """Return entries that can still produce an edge, with ``turn`` set to now, later or never."""
    labelled = workspace.store(graph.labelled(entries))
    component_stats = labelled.groupBy("shingle", "component").agg(
        count("*").alias("texts"), F.min("size").alias("smallest")
    )
    shingle_stats = workspace.store(
        component_stats.groupBy("shingle")
        .agg(
            F.max(struct("texts", "component"))["component"].alias("largest"),
            (F.sum("texts") - F.max("texts")).alias("outside"),
            ceil(F.sum("texts") / _PARTNERS_PER_SALT).alias("salts"),
            F.min("smallest").alias("smallest"),
            F.sum("texts").alias("count"),
        )
        .filter("outside > 0")
    )
    probe_state = (
        when(col("component") == col("largest"), "never")
        .when((xxhash64("node") / 2.0**64 + 0.5) * col("outside") <= quota, "now")
        .otherwise("later")
    )
    return (
        salted_join(labelled, shingle_stats, ["shingle"], counts=shingle_stats)
        .filter(
            _meets_jaccard_threshold(
                col("rest"), col("size") + col("smallest"), graph.threshold
            )
        )
        .select(*labelled.columns, "salts", probe_state.alias("turn"))
    )


def _find_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each probe with texts in other components whose overlap could meet the threshold."""
    salts = sequence(lit(0), col("salts") - 1)
    probes = (
        entries.filter("turn = 'now'").withColumn("salt", explode(salts)).alias("a")
    )
    candidates = entries.withColumn("salt", pmod(F.hash("node"), "salts")).alias("b")
    is_canonical_pair = (col("b.turn") != "now") | (col("a.node") < col("b.node"))
    return (
        probes.join(candidates, ["shingle", "salt"])
        .filter((col("a.component") != col("b.component")) & is_canonical_pair)
        .filter(
            _meets_jaccard_threshold(
                least("a.rest", "b.rest"), expr("a.size + b.size"), threshold
            )
        )
        .select(col("a.node").alias("a"), col("b.node").alias("b"))
    )


def _count() -> Column:
    return count("*").alias("count")


def _meets_jaccard_threshold(
    overlap: Column, sizes: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the threshold, given their overlap and the sum of their sizes."""
    return overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
