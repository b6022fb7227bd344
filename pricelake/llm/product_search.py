"""Exact search for the vectors with the highest inner products, by groups of vectors of similar length.

A product of two vectors is their lengths times the cosine between them. Once a query knows ``k`` products,
the least of them divided by both lengths is a cosine that a further vector must reach. Vectors are kept in
blocks of similar length, so this local threshold is nearly the same for a whole block. It tells how to search it:

- above 1, no vector of the block can be among the best, and the query skips it;
- close to 1, a matching vector must be nearly parallel to the query, so its share in the query's greatest
  coordinate lies in a narrow range, and only vectors in that range are multiplied;
- otherwise only vectors too short to reach the product are left out, and the others are multiplied at once.

The first products come from a bounded number of the longest vectors. Queries and vectors meet block by block;
pairs of blocks that no query needs are left out before anything is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, stored
from pricelake.llm.hashing import pack

FIRST_VECTORS = 1_024
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
NEARLY_PARALLEL = 0.9
_PRODUCTS = 1 << 21  # that are held at once
_MARGIN = 1e-6  # by which rounded bounds are loosened
_LOWEST = -np.iinfo(np.int64).max  # stands for no product


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(len(vectors), size)


def _exact(a: np.ndarray, b: np.ndarray, lengths: float) -> np.ndarray:
    """Integer inner products; floating point is used where it holds them exactly, given the greatest lengths' product."""
    kind = np.float32 if lengths < 1 << 24 else np.float64 if lengths < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _best(products: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest products of each row that reach its least value, ties to smaller ids."""
    bound = least
    if products.shape[1] > k:
        bound = np.maximum(least, -np.partition(-products, k - 1, axis=1)[:, k - 1])
    row, column = np.nonzero(products >= bound[:, None])
    order = np.lexsort((ids[column], -products[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    return row[np.arange(len(row)) - first < k], column[np.arange(len(row)) - first < k]


def _search(queries: dict[str, np.ndarray], vectors: dict[str, np.ndarray], k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vector id, product) of the best vectors of one block for each query of another."""
    order = np.argsort(-vectors["length"], kind="stable")
    ids, length, matrix = vectors["id"][order], vectors["length"][order], vectors["vector"][order]
    top, found = float(length[0]), []
    own = queries["length"]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(queries["least"] > 0, queries["least"] / (own * top), -1.0)
        # How many vectors are long enough; a query that needs no positive product takes all.
        reach = np.where(queries["least"] > 0, np.searchsorted(-length, -queries["least"] / own * (1 - _MARGIN), "right"), len(ids))
    narrow = (cosine >= NEARLY_PARALLEL) & (cosine <= 1 + _MARGIN)

    def keep(rows: np.ndarray, columns: np.ndarray) -> None:
        products = _exact(queries["vector"][rows], matrix[columns], float(own[rows].max()) * top)
        products[queries["id"][rows][:, None] == ids[columns][None]] = _LOWEST
        row, column = _best(products, ids[columns], np.maximum(queries["least"][rows], _LOWEST + 1), k)
        found.append((queries["id"][rows][row], ids[columns][column], products[row, column]))

    if narrow.any():
        unit = matrix / length[:, None]
        for q in np.flatnonzero(narrow):
            axis = np.abs(queries["vector"][q]).argmax()
            share, local = queries["vector"][q, axis] / own[q], min(cosine[q], 1.0)
            spread = np.sqrt((1 - local**2) * max(0.0, 1 - share**2)) + _MARGIN
            # Unit vectors at this cosine or closer have their coordinate on this axis between two bounds.
            along = unit[:reach[q], axis] * np.sign(share)
            highest = 1 + _MARGIN if abs(share) >= local else local * abs(share) + spread
            near = np.flatnonzero((along >= local * abs(share) - spread) & (along <= highest))
            if len(near):
                keep(np.array([q]), near)
    wide = np.flatnonzero(~narrow & (cosine <= 1 + _MARGIN) & (reach > 0))
    wide = wide[np.argsort(reach[wide], kind="stable")]
    step = max(1, _PRODUCTS // len(ids))
    for a in range(0, len(wide), step):
        rows = wide[a:a + step]
        keep(rows, np.arange(reach[rows].max()))
    return found


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    size = table["size"][0].as_py()
    made = {c: table[c].to_numpy() for c in table.column_names if c in ("id", "length", "least")}
    return made | {"vector": _matrix(table["vector"].combine_chunks(), size)}


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows whose vectors have the highest inner products with its own.

    Components are multiplied by ``scale`` and rounded down, and products are exact integers. Returns ``query_id``,
    ``rank`` (from 1), the other row's id and ``score``, ties to smaller ids; fewer rows if there are fewer vectors.
    Rows whose id or vector is null, or whose vector holds null, infinite or undefined components, take no part.
    Vectors of another number of components than the query's are passed over. Rows that repeat an id are vectors of
    their own, but never found for that id, and answered together if they are queries. Other columns are ignored. The first products are found when this is
    called.
    """

    def whole(batch: pa.RecordBatch) -> dict[str, object]:
        size = np.diff(batch.column(2).offsets.to_numpy())
        numbers = np.floor(scale * batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        rows = np.split(numbers, np.cumsum(size)[:-1])
        made = {"id": batch.column(0), "query": batch.column(1), "size": size, "length": np.array(list(map(np.linalg.norm, rows)))}
        return made | {"vector": pack([x.astype(np.int64) for x in rows])}

    numbers = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(numbers)
    made = map_batches(valid.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), vector_col), whole, "id long, query boolean, size int, length double, vector binary")
    made = stored(made, "vectors")

    firsts = made.orderBy(F.desc("length"), "id").limit(FIRST_VECTORS).toArrow()
    groups = {n: _columns(firsts.filter(pc.equal(firsts["size"], n))) for n in set(firsts["size"].to_pylist())}
    shared = vectors.sparkSession.sparkContext.broadcast(groups)

    def start(batch: pa.RecordBatch) -> dict[str, object]:
        least = np.full(batch.num_rows, _LOWEST)
        sizes, ids, lengths = (batch.column(c).to_numpy() for c in (1, 0, 2))
        for n, first in shared.value.items():
            rows = np.flatnonzero(sizes == n)
            if len(rows) and len(first["id"]) > k:
                products = _exact(_matrix(batch.column(3).take(pa.array(rows)), n), first["vector"], float(lengths[rows].max() * first["length"].max()))
                products[ids[rows][:, None] == first["id"][None]] = _LOWEST
                least[rows] = -np.partition(-products, k - 1, axis=1)[:, k - 1]
        return {c: batch.column(j) for j, c in enumerate(("id", "size", "length", "vector"))} | {"least": least}

    asked = map_batches(made.where("query").select("id", "size", "length", "vector"), start, "id long, size int, length double, vector binary, least long")
    # A vector shorter than this cannot be among the query's best; queries with like needs share a block.
    need = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length")).otherwise(0.0)
    asked = stored(asked.withColumn("need", need), "queries")

    def in_blocks(df: DataFrame, size: str, steps: int, limit: int, name: str) -> DataFrame:
        """Blocks of at most about ``limit`` rows with sizes in one of ``steps`` parts of a doubling."""
        level = F.floor(steps * F.log2(F.col(size) + 1)).cast("int")
        counts = df.groupBy("size", level.alias("level")).agg(F.ceil(F.count("*") / limit).cast("int").alias("blocks"))
        placed = df.withColumn("level", level).join(counts, ["size", "level"])
        return placed.withColumn(name, F.struct("level", F.pmod(F.xxhash64("id"), "blocks").alias("block"))).drop("level", "blocks")

    asked = in_blocks(asked, "need", 1, BLOCK_QUERIES, "query_block")
    given = in_blocks(made, "length", 8, BLOCK_VECTORS, "vector_block").drop("query")
    query_blocks = asked.groupBy("size", "query_block").agg(F.min("need").alias("need"))
    vector_blocks = given.groupBy("size", "vector_block").agg(F.max("length").alias("longest"))
    pairs = query_blocks.join(vector_blocks, "size").where(F.col("longest") >= F.col("need") * (1 - _MARGIN)).select("size", "query_block", "vector_block")
    keys = ["size", "query_block", "vector_block"]
    left = asked.join(pairs, ["size", "query_block"]).select(*keys, "id", "length", "least", "vector")
    right = given.join(pairs, ["size", "vector_block"]).select(F.col("size").alias("size"), *[F.col(c).alias(f"with_{c}") for c in keys[1:]], "id", "length", "vector")

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = _search(_columns(queries), _columns(block), k) if len(queries) and len(block) else []
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *(f[j] for f in found)]) for j, c in enumerate(("query_id", "id", "score"))})

    found = left.groupBy(*keys).cogroup(right.groupBy("size", "with_query_block", "with_vector_block")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
