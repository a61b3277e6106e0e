"""Gradient-boosted tree model stored as a node table, with batch scoring."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.functions.numbers import predict_above, sigmoid
from bounceback.models.encoder import Encoder
from bounceback.models.lookups import Leaf, LeafMasks, Split, PathStep
from bounceback.sources.tables import (
    collect_bounded,
    read_table,
    overwrite_table,
    table_path,
)

# Trees are sent to every task, so their size is checked on load. It does not grow with the data.
MAX_NODES = 200_000

# Rows per scoring batch, small enough for their leaf masks to fit in the CPU cache.
_SCORING_BATCH_ROWS = 128


@dataclass(frozen=True)
class TreeModel:
    """A feature encoder and tree ensemble. A row's log-odds are the sum of its leaf values."""

    encoder: Encoder
    nodes: pa.Table

    @classmethod
    def of(cls, encoder: Encoder, nodes_df: DataFrame) -> "TreeModel":
        """Build a model from a DataFrame with the ``schemas.TREE_NODES`` schema."""
        return cls(encoder, _collect_nodes(nodes_df))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TreeModel":
        """Load the encoder and trees from a model directory."""
        nodes_df = read_table(spark, model_dir, "tree_nodes")
        return cls(
            *run_concurrently(
                spark,
                lambda: Encoder.load(spark, model_dir),
                lambda: _collect_nodes(nodes_df),
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``feature_slots`` and ``tree_nodes`` tables."""
        run_concurrently(
            spark,
            lambda: self.encoder.save(spark, model_dir),
            lambda: overwrite_table(
                self.node_table(spark), table_path(model_dir, "tree_nodes")
            ),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-partition DataFrame with one row per node."""
        return spark.createDataFrame(self.nodes).coalesce(1)

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``n_trees`` trees, as if boosting had stopped."""
        tree_ids = pc.unique(self.nodes["tree_id"]).sort()[:n_trees]
        return TreeModel(
            self.encoder, self.nodes.filter(pc.is_in(self.nodes["tree_id"], tree_ids))
        )

    @cached_property
    def trees(self) -> list[list[Leaf]]:
        """The leaves of each tree, ordered from left to right."""
        nodes = {node["node_id"]: node for node in self.nodes.to_pylist()}
        positions = {
            slot.slot_id: index for index, slot in enumerate(self.encoder.slots)
        }

        def iter_leaves(node: dict, path: tuple[PathStep, ...]) -> Iterator[Leaf]:
            if node["is_leaf"]:
                yield Leaf(node["leaf_value"], path)
                return
            split = Split(
                positions[node["slot_id"]], node["threshold"], node["missing_left"]
            )
            for is_left, child in (
                (True, nodes[node["left_id"]]),
                (False, nodes[node["right_id"]]),
            ):
                yield from iter_leaves(
                    child,
                    (*path, PathStep(split, is_left, child["cover"] / node["cover"])),
                )

        return [
            list(iter_leaves(node, ()))
            for node in nodes.values()
            if node["node_depth"] == 0
        ]

    def log_odds(self, vector: Column | None = None) -> Column:
        """Return the non-null log-odds of ``vector``, by default the row's encoded features."""
        vector = self.encoder.vector() if vector is None else vector
        return make_batched_udf(
            LeafMasks(self.trees).log_odds, "double", _SCORING_BATCH_ROWS
        )(vector)

    def probability(self, vector: Column | None = None) -> Column:
        """Return the predicted probability of readmission."""
        return sigmoid(self.log_odds(vector))

    def score(self, admissions: DataFrame) -> DataFrame:
        """Add ``proba`` and the predicted class, ``predicted``. Supports streaming DataFrames."""
        scored_df = admissions.withColumn("proba", self.probability())
        return scored_df.withColumn("predicted", predict_above("proba"))

    def what_if(
        self, vector: Column, perturbations: Sequence[tuple[str, Sequence[Column]]]
    ) -> Column:
        """Return an array of the baseline log-odds followed by the log-odds for each perturbation.

        A perturbation is a feature name with replacement values for its slots, and is applied
        independently of the others. Each row is sent to Python once. Only trees that split on the
        feature are re-evaluated, and consecutive perturbations of the same feature reuse the masks
        computed for all other features.
        """
        masks = LeafMasks(self.trees)
        n_slots = len(self.encoder.slots)
        feature_groups = [
            (self.encoder.positions(feature), len(list(group)))
            for feature, group in groupby(feature for feature, _ in perturbations)
        ]
        sub_ensembles = [
            masks.splitting_on(changed_slots) for changed_slots, _ in feature_groups
        ]

        def rescore(batch: np.ndarray) -> np.ndarray:
            results = [masks.log_odds(batch[:, :n_slots])]
            offset = n_slots
            for ensemble, (changed_slots, group_size) in zip(
                sub_ensembles, feature_groups, strict=True
            ):
                fixed_slots = [
                    position
                    for position in range(n_slots)
                    if position not in changed_slots
                ]
                fixed_masks = ensemble.reachable(batch[:, fixed_slots], fixed_slots)
                baseline = ensemble.total(
                    ensemble.reachable(
                        batch[:, changed_slots], changed_slots, fixed_masks
                    )
                )
                for _ in range(group_size):
                    values = batch[:, offset : offset + len(changed_slots)]
                    perturbed = ensemble.total(
                        ensemble.reachable(values, changed_slots, fixed_masks)
                    )
                    results.append(results[0] + (perturbed - baseline))
                    offset += len(changed_slots)
            return np.column_stack(results)

        new_values = F.array(
            *[value for _, values in perturbations for value in values]
        )
        return make_batched_udf(rescore, "array<double>", _SCORING_BATCH_ROWS)(
            F.concat(vector, new_values)
        )


def make_batched_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, batch_size: int
) -> Callable[[Column], Column]:
    """Wrap a matrix function as an Arrow UDF mapping each input array to a scalar or an array."""

    def apply_trees(vectors: pa.Array) -> pa.Array:
        matrix = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
        batch_starts = range(0, len(matrix), batch_size)
        result = np.concatenate(
            [func(matrix[start : start + batch_size]) for start in batch_starts]
        )
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply_trees, return_type)


def _collect_nodes(nodes_df: DataFrame) -> pa.Table:
    nodes = collect_bounded(nodes_df, MAX_NODES, "tree nodes")
    return nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
