"""Cosine similarity search of a query table against an embedding table, both of any size.

The embedding matrix is partitioned into cells, and each query is scored against the cells it
probes. For exact search, a cell holds all vectors of one dimension. A matrix under the broadcast
limit is broadcast, which avoids a shuffle. A larger one is cogrouped with the queries in tiles of
bounded size, and each query's partial results are merged. In both cases, tasks emit only results,
never the full score matrix.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from wordahead.functions.batches import (
    extend_schema,
    list_lengths,
    to_matrix,
    normalize_rows,
)
from wordahead.functions.cosine import (
    MISSING_SCORE,
    ROUNDING_SCALE,
    CosineBlock,
    rank_hits,
)
from wordahead.functions.vectors import all_finite
from wordahead.runtime import (
    broadcast,
    broadcast_if_small,
    get_broadcast_limit,
    checkpoint,
    distribute_package,
    get_parallelism,
)

NUM_NEIGHBORS = 5
TILES_PER_TASK = 16
HITS_PER_BATCH = 1 << 18
QUERY_COLUMNS = ("vector", "cells", "k", "excluded")

BlocksByCell = Mapping[int, CosineBlock]
# Yields row indices into a query batch, together with the result columns for those rows.
QueryResults = Iterator[tuple[np.ndarray, Sequence[np.ndarray]]]


def is_valid_query(vector: Column, dim: int) -> Column:
    """Return whether a query vector has dimension ``dim`` and only finite elements."""
    return all_finite(vector) & (array_size(vector) == dim)


class CosineSearch:
    """Cosine search over a table of ``token_id``, a finite ``embedding`` and an optional ``cell``.

    Tokens are ranked by descending cosine similarity rounded to nine decimals, with ties broken by
    the lower id. If either vector is zero, the score is null and the token ranks last.

    Queries have a ``vector`` column and optionally ``excluded``, equal-length lists of tokens to
    skip. If the table has a ``cell``, queries also list the ``cells`` to probe, most promising
    first. The remaining columns must uniquely identify a query and are passed through to the result.
    """

    def __init__(self, table: DataFrame, scale: float = ROUNDING_SCALE):
        spark, self._scale = table.sparkSession, scale
        dim = array_size("embedding")
        cell = col("cell") if "cell" in table.columns else dim
        self._table = table.select(cell.alias("cell"), "token_id", "embedding")
        self._sizes = self._table.groupBy("cell").agg(
            count("*").alias("tokens"), F.max(8 * (dim + 1)).alias("row_bytes")
        )
        sizes = self._sizes.collect()
        self.cell_sizes = {size.cell: size.tokens for size in sizes}
        self.blocks = None
        if sum(size.tokens * size.row_bytes for size in sizes) <= get_broadcast_limit(
            spark
        ):
            self.blocks = broadcast(spark, _build_blocks(self._table.toArrow()))

    def nearest(self, queries: DataFrame, skip_best: bool = True) -> DataFrame:
        """Return ``(rank, neighbor_id, score)`` of the ``k`` nearest tokens; ``k`` is a query column.

        With ``skip_best``, the top hit is dropped first, whichever token it is, on the assumption
        that it is the query itself.
        """
        num_skipped = int(skip_best)
        adjusted_queries = queries.withColumn("k", col("k").cast("long") + num_skipped)
        search_fn = partial(_search_nearest, scale=self._scale)
        hits = self._scan(
            adjusted_queries,
            search_fn,
            "rank int, neighbor_id long, score double, k long",
        )
        if self.blocks is None:
            rounded_score = rint(coalesce("score", lit(MISSING_SCORE)) * self._scale)
            rank_window = Window.partitionBy(*_passthrough_columns(queries)).orderBy(
                -rounded_score, "neighbor_id"
            )
            hits = hits.withColumn("rank", row_number().over(rank_window)).where(
                "rank <= k"
            )
        return (
            hits.withColumn("rank", col("rank") - num_skipped)
            .where("rank > 0")
            .drop("k")
        )

    def rank_targets(self, queries: DataFrame) -> DataFrame:
        """Add ``target_rank``, the 1-based rank of the token ``target`` given its ``target_score``."""
        ranks = self._scan(queries, _rank_targets, "ahead long")
        if self.blocks is None:
            ranks = ranks.groupBy(*_passthrough_columns(queries)).agg(
                F.sum("ahead").alias("ahead")
            )
        return ranks.withColumn("target_rank", col("ahead") + 1).drop("ahead")

    def describe_scores(self, queries: DataFrame) -> DataFrame:
        """Return the count, min, max, mean and standard deviation of each query's non-null scores."""
        result_ddl = (
            "scored long, low double, high double, mean double, variance double"
        )
        stats = self._scan(queries, _describe_scores, result_ddl)
        scored = col("scored")
        mean = col("mean")
        variance = col("variance")
        if self.blocks is None:
            overall_mean = try_divide(F.sum(scored * mean), F.sum(scored))
            mean_square = try_divide(
                F.sum(scored * (variance + mean * mean)), F.sum(scored)
            )
            stats = stats.groupBy(*_passthrough_columns(queries)).agg(
                F.sum(scored).alias("scored"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                overall_mean.alias("mean"),
                (mean_square - overall_mean * overall_mean).alias("variance"),
            )
        return stats.select(
            *_passthrough_columns(queries),
            scored,
            col("low").alias("min_score"),
            col("high").alias("max_score"),
            mean.alias("mean_score"),
            sqrt(F.abs(variance)).alias("stddev_score"),
        )

    def _scan(
        self,
        queries: DataFrame,
        search_fn: Callable[[BlocksByCell, pa.RecordBatch], QueryResults],
        result_ddl: str,
    ) -> DataFrame:
        if "cells" not in queries.columns:
            queries = queries.withColumn("cells", array(array_size("vector")))
        passthrough_cols = _passthrough_columns(queries)
        broadcast_blocks = self.blocks
        schema = extend_schema(queries, passthrough_cols, result_ddl)

        def search_batches(
            blocks: BlocksByCell, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, columns in search_fn(blocks, batch):
                    result_arrays = [
                        pa.array(column, from_pandas=True) for column in columns
                    ]
                    keys = batch.select(passthrough_cols).take(rows).columns
                    yield pa.record_batch(keys + result_arrays, names=schema.names)

        if broadcast_blocks is not None:
            return queries.mapInArrow(
                lambda batches: search_batches(broadcast_blocks.value, batches), schema
            )

        def search_tile(tile_embeddings: pa.Table, tile_queries: pa.Table) -> pa.Table:
            result_batches = list(
                search_batches(
                    _build_blocks(tile_embeddings), tile_queries.to_batches()
                )
            )
            return (
                pa.Table.from_batches(result_batches)
                if result_batches
                else pa.table({})
            )

        distribute_package(queries.sparkSession)
        grouped_embeddings, grouped_queries = self._tiles(checkpoint(queries))
        return grouped_embeddings.cogroup(grouped_queries).applyInArrow(
            search_tile, schema
        )

    def _tiles(self, queries: DataFrame) -> tuple[GroupedData, GroupedData]:
        """Group both sides by tile, pairing every query slice of a cell with every token slice."""
        spark = queries.sparkSession
        # A task's memory budget is the broadcast limit, split between the two sides of a tile.
        max_side_bytes = max(get_broadcast_limit(spark) // 2, 1)
        probes = queries.withColumn("cell", explode("cells")).withColumn(
            "cells", array("cell")
        )
        grid = broadcast_if_small(
            self._sizes.join(probes.groupBy("cell").count(), "cell").select(
                "cell",
                ceil(col("tokens") * col("row_bytes") / max_side_bytes).alias(
                    "token_slices"
                ),
                ceil(col("count") * col("row_bytes") / max_side_bytes).alias(
                    "query_slices"
                ),
            )
        )
        num_tiles = grid.selectExpr("sum(token_slices * query_slices)").first()[0] or 0
        num_partitions = max(get_parallelism(spark), num_tiles // TILES_PER_TASK)

        def group_by_tile(
            df: DataFrame, key: Sequence[str], hash_col: str, replicate_col: str
        ) -> GroupedData:
            tile_key = ["cell", "token_slice", "query_slice"]
            return (
                df.join(grid, "cell")
                .withColumn(hash_col, pmod(xxhash64(*key), col(f"{hash_col}s")))
                .withColumn(
                    replicate_col,
                    explode(sequence(lit(0), col(f"{replicate_col}s") - 1)),
                )
                .repartition(num_partitions, *tile_key)
                .groupBy(*tile_key)
            )

        return (
            group_by_tile(self._table, ["token_id"], "token_slice", "query_slice"),
            group_by_tile(
                probes, _passthrough_columns(queries), "query_slice", "token_slice"
            ),
        )


def find_all_neighbors(
    table: DataFrame, k: int = NUM_NEIGHBORS, skip_best: bool = True
) -> DataFrame:
    """Return every token's exact nearest neighbors as ``(token_id, rank, neighbor_id, score)``."""
    queries = table.select(
        "token_id", col("embedding").alias("vector"), lit(k).alias("k")
    )
    repartitioned = queries.repartition(get_parallelism(table.sparkSession), "token_id")
    return CosineSearch(table).nearest(repartitioned, skip_best)


def _passthrough_columns(queries: DataFrame) -> list[str]:
    return [name for name in queries.columns if name not in QUERY_COLUMNS]


def _group_by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return zip(cell_ids.tolist(), np.split(order, starts[1:]))


def _build_blocks(embeddings: pa.Table) -> BlocksByCell:
    token_ids = embeddings["token_id"].to_numpy()
    vectors = embeddings["embedding"].combine_chunks()
    return {
        cell: CosineBlock(token_ids[rows], to_matrix(vectors.take(rows)))
        for cell, rows in _group_by_cell(embeddings["cell"].to_numpy())
    }


def _iter_probed_blocks(
    blocks: BlocksByCell, batch: pa.RecordBatch, first: int = 0, stop: int | None = None
) -> Iterator[tuple[CosineBlock, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield each probed block with its queries' row indices, unit vectors and excluded tokens.

    Only the ``[first:stop]`` slice of each query's cells is probed.
    """
    cells = pc.list_slice(batch["cells"], first, stop)
    query_rows = np.repeat(np.arange(batch.num_rows), list_lengths(cells))
    excluded = (
        to_matrix(batch["excluded"]) if "excluded" in batch.schema.names else None
    )
    for cell, indices in _group_by_cell(cells.flatten().to_numpy()):
        if cell in blocks:
            rows = query_rows[indices]
            queries = normalize_rows(to_matrix(batch["vector"].take(rows)))
            yield blocks[cell], rows, queries, (
                None if excluded is None else excluded[rows]
            )


def _search_nearest(
    blocks: BlocksByCell, batch: pa.RecordBatch, scale: float
) -> QueryResults:
    """Run the queries in chunks of similar ``k``, sized so that their hits fit in memory."""
    k_values = batch["k"].to_numpy()
    order = np.argsort(k_values, kind="stable")
    cumulative_hits = np.cumsum(
        k_values[order].clip(max=sum(map(len, blocks.values())))
    )
    for chunk in np.split(
        order, np.flatnonzero(np.diff(cumulative_hits // HITS_PER_BATCH)) + 1
    ):
        rows, *columns = _top_k_hits(blocks, batch.take(chunk), scale)
        yield chunk[rows], [*columns, k_values[chunk[rows]]]


def _top_k_hits(
    blocks: BlocksByCell, batch: pa.RecordBatch, scale: float
) -> list[np.ndarray]:
    """Return the row indices, ranks, token ids and cosines of each query's top ``k`` hits.

    The k-th best score in a query's first cell is the pruning threshold for its other cells.
    """
    k_values = batch["k"].to_numpy()
    thresholds = np.full(batch.num_rows, np.nan)
    rows = np.empty(0, np.int64)
    token_ids = np.empty(0, np.int64)
    cosines = np.empty(0)
    for probes in (
        _iter_probed_blocks(blocks, batch, stop=1),
        _iter_probed_blocks(blocks, batch, first=1),
    ):
        hits = [(rows, token_ids, cosines)]
        for block, query_rows, queries, excluded in probes:
            query_idx, *hit_columns = block.candidates(
                queries, k_values[query_rows], excluded, thresholds[query_rows]
            )
            hits.append((query_rows[query_idx], *hit_columns))
        rows, token_ids, cosines = map(np.concatenate, zip(*hits))
        ranks = rank_hits(rows, token_ids, cosines, scale)
        is_kth = ranks == k_values[rows]
        in_top_k = ranks <= k_values[rows]
        thresholds[rows[is_kth]] = cosines[is_kth]
        rows = rows[in_top_k]
        ranks = ranks[in_top_k]
        token_ids = token_ids[in_top_k]
        cosines = cosines[in_top_k]
    return [rows, ranks, token_ids, cosines]


def _rank_targets(blocks: BlocksByCell, batch: pa.RecordBatch) -> QueryResults:
    targets = batch["target"].to_numpy()
    cosines = batch["target_score"].to_numpy(zero_copy_only=False)
    for block, rows, queries, excluded in _iter_probed_blocks(blocks, batch):
        yield rows, [block.count_ahead(queries, targets[rows], cosines[rows], excluded)]


def _describe_scores(blocks: BlocksByCell, batch: pa.RecordBatch) -> QueryResults:
    for block, rows, queries, _ in _iter_probed_blocks(blocks, batch):
        yield rows, block.describe(queries)
