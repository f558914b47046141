"""Cluster embedding vectors around centroids, in integers, by tables of squared differences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are compared with the centroids at a time.
ROWS = 8192
#: Greater values count as this much, so that a distance fits 64 bits.
LARGEST = 1 << 27


def usable_vectors(vectors: DataFrame, dimensions: int, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has exactly ``dimensions`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) == dimensions) & finite)


def _whole_numbers(components: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _slices(batch: pa.RecordBatch, dimensions: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield parts of a batch, each with its vectors as whole numbers, one row a dimension."""
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        components = part.column(1).flatten().to_numpy(zero_copy_only=False)
        yield part, np.ascontiguousarray(_whole_numbers(components, scale).reshape(-1, dimensions).T)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance.

    ``values`` has a row for each dimension. Each dimension has a table with a
    row for every value that occurs in it and a column for every centroid: the
    squared difference. A vector's distances are the sum of its rows.
    """
    distances = np.zeros((values.shape[1], len(centroids)), np.int64)
    for here, there in zip(values, centroids.T):
        occurring, place = np.unique(here, return_inverse=True)
        table = (occurring[:, None] - there) ** 2
        distances += table[place]
    number = distances.argmin(1)
    return number, distances[np.arange(len(number)), number]


def _first_centroids(vectors: DataFrame, vector_id: str, vector: str, k: int, scale: int, seed: str) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vector_id).cast("string")), 256)
    rows = vectors.select(order.alias("_order"), F.col(vector).alias("_vector")).orderBy(F.asc_nulls_last("_order"), "_vector").limit(k).collect()
    return np.array([_whole_numbers(np.array(r["_vector"]), scale) for r in rows])


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64, seed: str = "1",
                    vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids that follow their vectors for ``rounds`` rounds.

    Each component ``x`` becomes the whole number ``floor(scale * x)``. The
    first centroids are the ``k`` vectors whose ids, after the seed, have the
    smallest SHA-256. A round moves each centroid to the rounded-down mean of
    its vectors; one without vectors stays. All sums are exact, so the result
    doesn't depend on how the rows are dealt out. Every round reads the table
    anew and brings only sums back: ``k * dimensions`` numbers.

    Returns ``vector_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid`` (its components). Vectors of another length, or with a null,
    NaN or infinite component, are left out. Repeated rows count as often as
    they occur. With fewer vectors than ``k`` there are as many centroids as
    vectors. Components from ``2^27 / scale`` on count as that much.
    """
    kept = usable_vectors(vectors.select(vector_id, vector), dimensions, vector)
    centroids = _first_centroids(kept, vector_id, vector, k, scale, seed)
    schema = f"{vector_id} {vectors.schema[vector_id].dataType.simpleString()}, cluster int, distance long, " \
        "cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)

    def gathered(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The vectors' sums by cluster and dimension, their numbers and the distances, by cluster."""
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dimensions + 2), np.int64)
            for batch in batches:
                for _, values in _slices(batch, dimensions, scale):
                    number, distance = nearest(values, centroids)
                    for cluster in np.unique(number):
                        own = number == cluster
                        sums[cluster] += [*values[:, own].sum(1), own.sum(), distance[own].sum()]
            cluster, column = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, column, sums)], names=["cluster", "column", "total"])

        rows = kept.mapInArrow(gather, "cluster long, column long, total long").groupBy("cluster", "column") \
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        totals = np.zeros((len(centroids), dimensions + 2), object)
        for row in rows:
            totals[row["cluster"], row["column"]] = int(row["total"])
        return totals[:, :dimensions], totals[:, dimensions], list(totals[:, dimensions + 1])

    for _ in range(rounds):
        sums, counts, _ = gathered(centroids)
        filled = counts > 0
        centroids = centroids.copy()
        centroids[filled] = (sums[filled] // counts[filled, None]).astype(np.int64)
    inertias = gathered(centroids)[2]
    total = sum(inertias)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in _slices(batch, dimensions, scale):
                number, distance = nearest(values, centroids)
                places = pa.array(number)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), places.cast(pa.int32()), pa.array(distance), pa.array(inertias, pa.int64()).take(places),
                     pa.array(np.full(len(number), total, np.int64)), pa.array(centroids.tolist(), pa.list_(pa.int64())).take(places)],
                    names=[vector_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return kept.mapInArrow(label, schema)
