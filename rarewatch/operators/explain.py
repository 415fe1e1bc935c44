"""Why a saved forest gives a record its threat probability.

Each step on a record's way through a tree changes the share of threats among the training rows that took the same
way. That change is the effect of the feature that the step splits on. The effects and the share at the root add up
to the record's threat probability, so every alert can be explained by its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.features import feature_array
from rarewatch.operators.forest import scaler_stds
from rarewatch.schema import FEATURES

# Effects closer than this count as equal.
EQUAL_WITHIN = 1e-12


class TreePaths:
    """The nodes of all trees, one after the other."""

    def __init__(self, nodes: pd.DataFrame, stds: list[float]) -> None:
        nodes = nodes.drop_duplicates(["tree_id", "node_id"])
        places = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])
        find = lambda column: places.get_indexer(pd.MultiIndex.from_arrays([nodes["tree_id"], nodes[column]]))
        counts = np.array([list(c) for c in nodes["class_counts"]], float)
        self.share = counts[:, 1] / counts.sum(1)
        self.left, self.right = find("left_child"), find("right_child")
        self.roots = np.flatnonzero(nodes["node_id"] == 0)
        # A split without a feature counts for none of them; without a threshold, no value is below it.
        self.feature = nodes["feature_index"].fillna(len(stds)).to_numpy(int)
        self.threshold = nodes["threshold"].to_numpy(float)
        self.threshold[self.feature == len(stds)] = np.nan
        self.stds = np.array(stds)

    def effects(self, features: np.ndarray) -> np.ndarray:
        """By row and feature: the changes of the threat share, averaged over the trees."""
        n, width = features.shape
        scaled = np.divide(features, self.stds, out=np.zeros_like(features), where=self.stds != 0)
        scaled = np.column_stack([scaled, np.zeros(n)])
        row = np.repeat(np.arange(n), len(self.roots))
        at, total = np.tile(self.roots, n), np.zeros(n * (width + 1))
        while True:
            inner = self.left[at] >= 0
            row, at = row[inner], at[inner]
            if not len(at):
                return total.reshape(n, -1)[:, :width] / len(self.roots)
            feature = self.feature[at]
            below = np.where(scaled[row, feature] <= self.threshold[at], self.left[at], self.right[at])
            total += np.bincount(row * (width + 1) + feature, self.share[below] - self.share[at], len(total))
            at = below


def with_effects(rows: DataFrame, nodes: DataFrame, scaler: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Adds ``base``, ``effects`` (by feature, in order) and ``main_feature`` to scorable rows.

    main_feature has the largest effect; among equal ones, the first in feature order. As for scoring, every task gets
    the whole forest.
    """
    columns = ["tree_id", "node_id", "left_child", "right_child", "feature_index", "threshold", "class_counts"]
    paths = TreePaths(nodes.select(*columns).toPandas(), scaler_stds(scaler, len(features)))
    shared = rows.sparkSession.sparkContext.broadcast(paths)

    @F.pandas_udf("array<double>")
    def effects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series(list(shared.value.effects(np.array(values.tolist(), float).reshape(-1, len(features)))), dtype=object)

    explained = rows.withColumn("base", F.lit(float(paths.share[paths.roots].mean()))).withColumn("effects", effects(feature_array(features)))
    large = F.transform("effects", lambda x: x >= F.array_max("effects") - EQUAL_WITHIN)
    names = F.array(*map(F.lit, features))
    return explained.withColumn("main_feature", F.element_at(names, F.array_position(large, True).cast("int")))
