"""Exact top-k inner product search with MaxScore pruning (Turtle and Flood, "Query evaluation").

Each dimension is a term whose postings are the vectors that are non-zero in it. A term's score contribution is bounded
by the query weight times the extreme value of its postings. The lowest-bound terms, whose bounds sum to less than the
current k-th best score, are non-essential: they alone can't put a vector in the top k. Only the essential terms'
postings are traversed, and non-essential terms are probed only while a candidate can still reach that threshold.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each block is searched against each
shard once, and the per-shard results are merged. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, forall, transform, when

from riskloom.functions.columns import ColumnOrName
from riskloom.operators.ranking import top_n_per_group
from riskloom.storage.shipping import ship_library

# If squared norms are below this limit, so is any partial inner product, and the sum of two fits in a long.
_MAX_SCORE = 2**62 - 2**32


def quantize(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``. Return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and the integer array ``vector``; other columns are ignored. Ties go to the smaller id.
    Shorter vectors, including empty ones, are zero-padded. A row is dropped if its id, its vector or any component is
    null, or if its L2 norm is about 2 ** 31 or more, since a score could then overflow a long. Duplicate ids are
    deduplicated by keeping the lexicographically greatest vector. If either input is empty, so is the result.

    Args:
        exclude_own_id: Whether to exclude the vector that has the same id as the query.
        shard_rows: The number of vectors a task indexes at once. Like ``block_queries``, it doesn't affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    replicated_queries = _clean_vectors(queries).selectExpr(
        "vec_id AS query_id",
        "vector AS weights",
        f"explode(sequence(0L, {num_shards - 1})) AS query_shard",
        f"pmod(xxhash64(vec_id), {num_query_blocks}) AS query_block",
    )
    replicated_vectors = _clean_vectors(vectors).selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_query_blocks - 1})) AS block",
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(block) and len(shard):
            dim = max(
                1,
                *(
                    pc.max(pc.list_value_length(v)).as_py()
                    for v in (block["weights"], shard["vector"])
                ),
            )
            shard = shard.sort_by("vec_id")
            index = PostingIndex(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim)
            )
            for query_id, weights in zip(
                block["query_id"].to_numpy(),
                _to_matrix(block["weights"], dim),
                strict=True,
            ):
                ids, scores = index.search(
                    weights, k, skip=query_id if exclude_own_id else None
                )
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    cogrouped = replicated_queries.groupBy("query_shard", "query_block").cogroup(
        replicated_vectors.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, place="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class PostingIndex:
    """Inverted index over one shard. Ids must be ascending. ``postings_read`` counts postings read across searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.columns = np.ascontiguousarray(vectors.T)
        self.postings = [_build_postings(values) for values in self.columns]
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)
        self.highest_at = vectors.argmax(axis=0)
        self.lowest_at = vectors.argmin(axis=0)
        self.postings_read = 0

    def search(
        self, weights: np.ndarray, k: int, skip: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding the id ``skip``."""
        is_eligible = np.ones(len(self.ids), bool) if skip is None else self.ids != skip
        bounds = np.maximum(weights * self.highest, weights * self.lowest)
        terms = np.flatnonzero(weights)
        terms = terms[np.argsort(bounds[terms], kind="stable")]
        in_range = np.cumsum(bounds[terms], dtype=np.float64) < _MAX_SCORE
        # cumulative_bounds[n] is an upper bound on the total contribution of the n lowest-bound terms.
        cumulative_bounds = np.append(
            0, np.where(in_range, np.cumsum(bounds[terms]), _MAX_SCORE)
        )

        # Seed the threshold from the top-scoring vector of each query term.
        seed_rows = np.unique(
            np.where(weights > 0, self.highest_at, self.lowest_at)[terms]
        )
        threshold = self._kth_score(seed_rows[is_eligible[seed_rows]], weights, k)
        num_non_essential = int(np.searchsorted(cumulative_bounds[1:], threshold))
        scores = np.zeros(len(self.ids), np.int64)
        for term in terms[num_non_essential:]:
            rows, values = self.postings[term]
            scores[rows] += weights[term] * values
            self.postings_read += len(values)

        rows = np.flatnonzero(
            (scores + cumulative_bounds[num_non_essential] >= threshold) & is_eligible
        )
        scores = scores[rows]
        if len(rows) > 4 * k:
            threshold = max(
                threshold,
                self._kth_score(
                    rows[np.argpartition(scores, -4 * k)[-4 * k :]], weights, k
                ),
            )
        for num_remaining in range(num_non_essential, 0, -1):
            competitive = (
                scores >= threshold - cumulative_bounds[num_remaining]
            ).nonzero()[0]
            rows = rows[competitive]
            term = terms[num_remaining - 1]
            scores = scores[competitive] + weights[term] * self.columns[term][rows]
            self.postings_read += len(rows)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def _kth_score(self, rows: np.ndarray, weights: np.ndarray, k: int) -> int:
        self.postings_read += len(rows) * np.count_nonzero(weights)
        return (
            np.partition(self.vectors[rows] @ weights, -k)[-k]
            if len(rows) >= k
            else -_MAX_SCORE
        )


def _build_postings(values: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return a term's row indexes and values. Dense terms use a slice over all rows, which is faster to read."""
    rows = np.flatnonzero(values)
    return (
        (slice(None), values) if 2 * len(rows) > len(values) else (rows, values[rows])
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_vectors = valid_vectors.filter(
        f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SCORE}"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
