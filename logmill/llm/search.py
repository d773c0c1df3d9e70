"""Exact top-k inner product search that scales to any number of queries and vectors.

Both sides are hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is searched with one call
to :mod:`logmill.llm.bounded_scan`. Nothing is broadcast, duplicate vectors cause no skew, and each tile emits at most
``k`` rows per query. A vector is shuffled once for each block of the other side, so blocks are as large as memory
allows, unless that would leave partitions empty.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.bounded_scan import VerticalIndex, search_slabs
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum total number of vector components per block (32 MB).
BLOCK_COMPONENTS = 1 << 22
_SLABS_PER_BLOCK = 8
_MIN_VECTOR_WIDTH = 16
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the integer ``floor(scale * x)`` so that scores are exact.

    The result is null if any component is null or not finite.
    """
    values = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite, F.transform(values, lambda value: F.floor(value * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, ranked by the inner product of their integer vectors.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. With
    ``exclude_self``, candidates with the same id as the query are skipped.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range. Duplicate candidates are not removed, and queries with the same id share one ranking. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df, query_size = _prepare_vectors(queries, id_column, vector_column)
    candidate_df, candidate_size = _prepare_vectors(
        candidates, id_column, vector_column
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slab_size = max(block_components // _SLABS_PER_BLOCK, 1)
    query_blocks, candidate_blocks = _block_counts(
        (query_size, candidate_size), slab_size, num_partitions
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_candidates):
            return _HITS_SCHEMA.empty_table()
        sides = tile_queries, tile_candidates
        width = max(
            pc.max(pc.list_value_length(side["vector"])).as_py() for side in sides
        )
        slab_rows = max(slab_size // max(width, _MIN_VECTOR_WIDTH), 1)
        chunks = (
            tile_candidates.slice(start, slab_rows)
            for start in range(0, len(tile_candidates), slab_rows)
        )
        slabs = (VerticalIndex(*_to_numpy_arrays(chunk, width)) for chunk in chunks)
        return pa.table(
            search_slabs(
                *_to_numpy_arrays(tile_queries, width), slabs, k, exclude_self
            ),
            schema=_HITS_SCHEMA,
        )

    tile_keys = "query_block", "candidate_block"
    query_df = query_df.select(
        "*", assign_block(query_blocks), explode_blocks(candidate_blocks)
    ).toDF("id", "vector", *tile_keys)
    candidate_df = candidate_df.select(
        "*", explode_blocks(query_blocks), assign_block(candidate_blocks)
    ).toDF("id", "vector", *tile_keys)
    # An explicit partition count stops Spark from coalescing tiles, which are small but expensive to compute.
    num_tasks = min(query_blocks * candidate_blocks, num_partitions)
    left, right = (
        side.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for side in (query_df, candidate_df)
    )
    hits = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    """Return the valid rows and their total number of vector components, including padding."""
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    vectors = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda value: value.isNotNull())
    )
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return vectors, count * max(width or 0, _MIN_VECTOR_WIDTH)


def _block_counts(
    sizes: tuple[int, int], slab_size: int, num_partitions: int
) -> list[int]:
    """Return the smallest block count for each side that yields at least as many tiles as partitions.

    Blocks consist of whole slabs, so small inputs may yield fewer tiles.
    """
    for num_slabs in range(_SLABS_PER_BLOCK, 0, -1):
        counts = [max(math.ceil(size / (num_slabs * slab_size)), 1) for size in sizes]
        if math.prod(counts) >= num_partitions:
            break
    return counts


def _to_numpy_arrays(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((len(table), max(width, 1)), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["id"].to_numpy(), matrix
