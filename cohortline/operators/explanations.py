"""Decompose a random forest's predicted probability into per-feature contributions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from cohortline.operators.classifiers import (
    feature_names,
    forest_nodes,
    scaled_features,
)
from cohortline.operators.features import drop_incomplete

_BLOCK_ROWS = 512
"""Number of rows explained at a time, kept small so that their arrays fit in the CPU cache."""


@dataclass(frozen=True)
class _Trees:
    """A forest flattened into arrays with a global node index. A leaf's children point to itself.

    ``credits`` holds each node's per-feature contributions, summed along the path from the root.
    """

    roots: list[int]
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share: np.ndarray
    credits: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Row], features: list[str]) -> "_Trees":
        """Build the arrays from ``forest_nodes`` rows. Parents must precede their children."""
        node_index = {(row.tree, row.node): idx for idx, row in enumerate(nodes)}
        split_feature = np.array(
            [features.index(row.feature or features[0]) for row in nodes]
        )
        node_prob = np.array([row.positive_share for row in nodes])
        children = np.repeat(np.arange(len(nodes)), 2)
        contribs = np.zeros((len(nodes), len(features)))
        for (tree, node), idx in node_index.items():
            if node > 1:
                parent = node_index[tree, node // 2]
                children[2 * parent + node % 2] = idx
                contribs[idx] = contribs[parent]
                contribs[idx, split_feature[parent]] += (
                    node_prob[idx] - node_prob[parent]
                )
        roots = [idx for (_, node), idx in node_index.items() if node == 1]
        depth = max(row.node for row in nodes).bit_length() - 1
        threshold = np.array([row.threshold or 0.0 for row in nodes])
        return cls(
            roots, depth, split_feature, threshold, children, node_prob, contribs
        )

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row of scaled features reaches in each tree."""
        offsets = np.arange(0, values.size, values.shape[1])
        idx = np.repeat(self.roots, len(values)).reshape(len(self.roots), -1)
        for _ in range(self.depth):
            goes_right = values.take(
                offsets + self.feature.take(idx)
            ) > self.threshold.take(idx)
            idx = self.children.take(2 * idx + goes_right)
        return idx

    def explain(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and feature contributions for each row of scaled features."""
        probs = np.zeros(len(values))
        contribs = np.zeros(values.shape)
        for start in range(0, len(values), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            for leaf_indices in self.leaves(values[block]):
                probs[block] += self.share.take(leaf_indices)
                contribs[block] += self.credits.take(leaf_indices, axis=0)
        return probs / len(self.roots), contribs / len(self.roots)


def explain_forest(
    df: DataFrame, model: PipelineModel, key: str, prob_col: str
) -> DataFrame:
    """Decompose each complete row's probability into ``base_prob`` plus ``credit_<feature>`` terms.

    Each split on a row's decision path attributes the parent-to-child change in positive rate to
    its feature, and contributions are averaged over the trees. ``top_feature`` has the largest
    positive contribution, with ties going to the first feature. Contributions describe the model;
    they are not causal effects.
    """
    names = feature_names(model)
    trees = _Trees.of(sorted(forest_nodes(df.sparkSession, model).collect()), names)
    base_prob = trees.share[trees.roots].mean()

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs, contribs = trees.explain(
                batch[1].flatten().to_numpy().reshape(-1, len(names))
            )
            top_indices = pa.array(
                contribs.argmax(axis=1), mask=contribs.max(axis=1) <= 0
            )
            yield pa.record_batch(
                {
                    key: batch[0],
                    prob_col: probs,
                    "base_prob": np.full(len(batch), base_prob),
                }
                | {"top_feature": pa.array(names).take(top_indices)}
                | {f"credit_{name}": column for name, column in zip(names, contribs.T)}
            )

    schema = [f"{key} {dict(df.dtypes)[key]}", f"{prob_col} double", "base_prob double"]
    schema += ["top_feature string", *(f"credit_{name} double" for name in names)]
    scaled_df = scaled_features(drop_incomplete(df, names), model, key)
    return scaled_df.mapInArrow(explain_batches, ", ".join(schema))
