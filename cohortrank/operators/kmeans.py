"""k-means on standardized features, in a few passes over the data.

The restarts needed to avoid a poor local optimum run on a weighted summary: each row is assigned to
the nearest sampled row, and each resulting cell is reduced to its size and mean (Bahmani et al.,
"Scalable k-means++", 2012). Lloyd's algorithm then runs on all rows until convergence, with one
aggregation per iteration. MLlib's implementation would scan the data dozens of times per restart,
and can return too few clusters when there are extreme outliers.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortrank.functions.columns import double_array, named_columns
from cohortrank.functions.ratios import ratio
from cohortrank.storage.workspace import checkpoint_with_metrics

_CELLS = 2000
_NUM_RESTARTS = 12
_MATMUL_BATCH_ROWS = 1024

# A summary may miss a better clustering if within-cell cost exceeds this fraction of the total.
_HIDDEN_SHARE = 0.2

# A clustering has converged once updating its centres would lower the cost by under this fraction.
_TOLERANCE = 5e-4


def k_means(
    df: DataFrame, features: Sequence[str], id_column: str, num_clusters: int
) -> DataFrame:
    """Standardize the features and add each row's ``cluster`` and ``distance`` to its centroid.

    Cluster IDs start at 0. Fewer than ``num_clusters`` are returned if there are too few distinct
    rows. Rows are sampled by a hash of ``id_column``, so the result is independent of partitioning.
    """
    points, row_count = _standardize_features(df, features)
    if row_count == 0:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")

    clustering = _Split(points, features, np.zeros((num_clusters, len(features))))
    while True:
        means, sizes, within_cell_cost = clustering.summary(id_column)
        initial_centres = np.resize(
            _choose_initial_centres(means, sizes, num_clusters), clustering.means.shape
        )
        candidate = _Split(points, features, initial_centres)
        if candidate.cost >= (1 - _TOLERANCE) * clustering.cost:
            break
        clustering = candidate
        if within_cell_cost <= _HIDDEN_SHARE * clustering.cost:
            break
    return _iterate_until_converged(clustering, _TOLERANCE)


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """Cluster like :func:`k_means`, but from the given centres and without standardizing."""
    return _iterate_until_converged(
        _Split(points, features, np.array(centres, float)), tolerance
    )


def _iterate_until_converged(clustering: "_Split", tolerance: float) -> DataFrame:
    """Run Lloyd's algorithm until convergence, reseeding empty clusters at the farthest row."""
    points = clustering.points
    features = clustering.features
    while clustering.gain > tolerance * clustering.cost or not clustering.sizes.all():
        centres = clustering.means.copy()
        centres[clustering.sizes == 0] = clustering.farthest
        updated = _Split(points, features, centres)
        # The cost fails to decrease only because of rounding error or too few distinct rows.
        if updated.cost >= clustering.cost:
            break
        clustering = updated
    distance = (
        f"sqrt({_squared_distances(features, clustering.means)}[cluster]) AS distance"
    )
    return clustering.rows.selectExpr(*points.columns, "cluster", distance)


class _Split:
    """Nearest-centre assignments and per-cluster sizes and means, computed in one pass."""

    def __init__(
        self, points: DataFrame, features: Sequence[str], centres: np.ndarray
    ) -> None:
        self.points, self.features = points, features
        with_costs = points.select(
            "*", *named_columns(costs=_squared_distances(features, centres))
        )
        self.rows = with_costs.selectExpr(
            *points.columns,
            "array_min(costs) AS cost",
            "CAST(array_position(costs, array_min(costs)) - 1 AS INT) AS cluster",
        )
        self.sizes = np.zeros(len(centres))
        self.means = centres.copy()
        self.cost = 0.0
        cluster_stats = self.rows.groupBy("cluster").agg(
            *named_columns(size="count(*)", cost="sum(cost)", reach="max(cost)"),
            *named_columns(
                mean=_feature_agg_expr(features, "avg({})"),
                far=_feature_agg_expr(features, "max_by({}, cost)"),
            ),
        )
        cluster_stats = cluster_stats.collect()
        for row in cluster_stats:
            self.sizes[row.cluster], self.means[row.cluster] = row.size, row.mean
            self.cost += row.cost
        self.farthest = max(cluster_stats, key=lambda row: row.reach).far
        self.gain = self.sizes @ ((self.means - centres) ** 2).sum(axis=1)

    def summary(self, id_column: str) -> tuple[np.ndarray, np.ndarray, float]:
        """Group all rows into about ``_CELLS`` cells and return their means, sizes and total cost.

        Cells are centred on sampled rows. Sampling favours distant rows and small clusters.
        """
        cost_weight = ratio("cost", f"{self.cost}D")
        cluster_weight = f"1 / ({np.count_nonzero(self.sizes)} * {double_array(self.sizes)}[cluster])"
        probability = f"{_CELLS} * ({cost_weight} + {cluster_weight}) / 2"
        sample = self.rows.where(
            f"pmod(xxhash64({id_column}), {2**53}) / {2**53} < {probability}"
        )
        centres = np.unique(
            [self.farthest, *sample.select(*self.features).collect()], axis=0
        )

        points = self.points.select(*self.features)
        schema = f"{points.schema.toDDL()}, cell BIGINT"
        cells = points.mapInPandas(
            partial(_assign_cells, centres=centres), schema
        ).groupBy("cell")
        variance = " + ".join(f"var_pop({name})" for name in self.features)
        cell_aggs = named_columns(
            mean=_feature_agg_expr(self.features, "avg({})"),
            size="count(*)",
            spread=variance,
        )
        _, means, sizes, variances = map(
            np.array, zip(*sorted(cells.agg(*cell_aggs).collect()))
        )
        return means, sizes, sizes @ variances


def _assign_cells(
    batches: Iterator[pd.DataFrame], centres: np.ndarray
) -> Iterator[pd.DataFrame]:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            chunk = batch[start : start + _MATMUL_BATCH_ROWS]
            yield chunk.assign(
                cell=(half_squared_norms - chunk.to_numpy() @ centres.T).argmin(axis=1)
            )


def _feature_agg_expr(features: Sequence[str], agg_template: str) -> str:
    return f"array({', '.join(map(agg_template.format, features))})"


def _standardize_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, int]:
    """Convert features to z-scores (0 if constant) and return the DataFrame and its row count."""
    metric_exprs = {"row_count": "count(*)"}
    for name in features:
        metric_exprs[f"mean_{name}"] = f"avg({name})"
        metric_exprs[f"spread_{name}"] = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0D)"
        )
    checkpointed, metrics = checkpoint_with_metrics(df, **metric_exprs)
    columns = {name: name for name in df.columns}
    for name in features:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"spread_{name}"]
        columns[name] = f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
    return checkpointed.select(*named_columns(**columns)), metrics["row_count"]


def _choose_initial_centres(
    cell_means: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centres from several runs of weighted k-means++ on the cell means."""
    rng = np.random.default_rng(0)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> tuple[np.ndarray, float]:
        centres = rng.choice(cell_means, 1, p=weights / weights.sum())
        best_cost = np.inf
        while (
            len(centres) < num_clusters
            and (weighted_costs := weights * compute_costs(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cell_means, p=weighted_costs / weighted_costs.sum()),
                ]
            )
        while (
            cost := weights @ (cost_matrix := compute_costs(centres)).min(axis=1)
        ) < best_cost:
            labels = cost_matrix.argmin(axis=1)
            best_cost = cost
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centres = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return centres, best_cost

    return min(
        (fit_once() for _ in range(_NUM_RESTARTS)), key=lambda result: result[1]
    )[0]


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres.tolist()
    )
    return f"array({', '.join(distance_exprs)})"
