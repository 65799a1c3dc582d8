"""Whitening of embeddings: uncorrelated coordinates of equal variance.

The vectors are the rows of a distributed block matrix. Its transpose times
itself is the scatter matrix, of which only dimensions by dimensions entries
reach the driver. The eigenvectors found there, scaled, make a small matrix by
which the block matrix is multiplied, and that projects every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.scratch import staged

#: Entries of a matrix block, which is as wide as the vectors.
BLOCK_VALUES = 1 << 17
#: Row blocks that one task multiplies for the scatter matrix.
BLOCKS_A_TASK = 16


def _unusable(entry: Column) -> Column:
    return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))


def _total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0).cast("long"), lambda total, entry: total + entry).cast("decimal(38,0)")


def _exact(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(38,0)")


def whole_steps(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """Leave out vectors with missing or non-finite entries, and round the others down to 1/steps.

    Adds `x`, an array of longs. Vectors shorter than the longest one are taken
    to end in zeros.
    """
    kept = vectors.where(F.col(column).isNotNull()).where(~F.exists(column, _unusable))
    kept = kept.withColumn("x", F.transform(column, lambda c: F.floor(F.lit(float(steps)) * c.cast("double"))))
    longest = kept.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))
    return kept.withColumn("x", F.concat("x", missing))


def _numbered(table: DataFrame) -> DataFrame:
    """Store a table with a row number `at`, unique and with few gaps."""
    table = staged(table.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    most = (table.agg(F.max(place)).first()[0] or 0) + 1
    return table.withColumn("at", part * most + place).drop("_id")


def _packed(rows: pa.Table, mean: np.ndarray, height: int) -> pa.Table:
    """The rows of one block, centred, as the bytes of a matrix in column order."""
    block = np.zeros((height, len(mean)), order="F")
    values = rows.column("x").combine_chunks().flatten().to_numpy()
    block[rows.column("at").to_numpy() % height] = values.reshape(-1, len(mean)) - mean
    return pa.Table.from_pylist([{"block": rows.column("at")[0].as_py() // height, "data": block.tobytes(order="F")}])


def _blocks(rows: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The centred vectors, at the row numbers `at`."""
    width = len(mean)
    height = max(1, BLOCK_VALUES // width)
    groups = rows.select("at", "x").groupBy(F.expr(f"at div {height}"))
    packed = groups.applyInArrow(lambda table: _packed(table, mean, height), "block long, data binary")
    blocks = packed.rdd.map(lambda r: ((r.block, 0), DenseMatrix(height, width, np.frombuffer(r.data))))
    return BlockMatrix(blocks, height, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix.

    Without a number of splits of the long side, one task would multiply all blocks.
    """
    splits = matrix.numRowBlocks // BLOCKS_A_TASK + 1
    other = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _components(variance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding errors, largest first, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh((variance + variance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > values[:1].clip(0) * len(values) * np.finfo(float).eps
    values, vectors = values[real][:most], vectors[:, real][:, :most]
    largest = vectors[np.abs(vectors).argmax(0), np.arange(len(values))]
    return values, vectors * np.sign(largest)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Project vectors on their main components, scaled to a variance of 1.

    vectors: an array column and any other columns, which stay. Each entry is
    first rounded down to a whole number of 1/steps (x). Mean and covariance are
    those of the distinct x, so copies have no weight of their own. Vectors that
    are null, or hold null, NaN or infinite entries, are left out.

    Adds `n`, the number of distinct x; `deviation`, the sum of (n x - sum of all
    x)^2 over the dimensions, as an exact decimal; `whitened`, an array with one
    entry a component; `explained`, the share of the variance of each component;
    and `identity_error`, the largest difference between the covariance of
    `whitened` and the identity matrix. Components without variance are left out,
    so `whitened` is empty if all vectors are equal. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    own = [c for c in vectors.columns if c != column]
    kept = whole_steps(vectors.select(F.struct(*own, column).alias("own"), F.col(column).alias("_vector")), "_vector", steps)
    rows = _numbered(kept.select("own", "x"))
    distinct = staged(rows.groupBy("x").agg(F.min("at").alias("at")), "distinct-vectors")
    n = distinct.count()
    sums = distinct.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x"))
    sums = [r.x for r in sums.orderBy("place").collect()]
    mean = np.array(sums, float) / max(n, 1)
    values, scale = np.zeros(0), 1.0
    if sums:
        variance = _scatter(_blocks(distinct, mean)) / n
        values, axes = _components(variance, components)
        scale = np.trace(variance)
    if len(values):
        turn = DenseMatrix(len(sums), len(values), (axes / np.sqrt(values)).ravel(order="F"))
        turn = BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1), len(sums), len(values))
        product = _blocks(rows, mean).multiply(turn).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
        projected = projected.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
        rows = staged(rows.join(projected, "at"), "whitened")
    else:
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))

    once = rows.join(distinct.select("at"), "at", "left_semi")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    covariance = once.agg(F.lit(0), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs, strict=True)), default=0.0)

    # Multiplied out, so that only these three terms can pass 64 bits.
    squares = _total(F.transform("x", lambda x: x * x))
    crossed = _total(F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * s))
    deviation = _exact(n * n) * squares - _exact(2 * n) * crossed + _exact(sum(s * s for s in sums))
    return rows.select(
        "own.*",
        F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"),
        "whitened",
        F.array(*[F.lit(float(v / scale)) for v in values]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
