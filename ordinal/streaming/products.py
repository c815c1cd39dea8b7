"""A matrix-vector product updated incrementally from a stream of additive matrix entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.sql import named_columns
from ordinal.operators.sparse import matrix_vector_product
from ordinal.sources.batch_tables import TieredTable
from ordinal.streaming.job import StreamJob


class MatrixVectorProduct(StreamJob):
    """Maintain each row `i`'s count `n_entries` and its product `y` with the static `vector`, a table of `i, x`.

    The product is linear, so each batch adds its partial product and the matrix itself is never stored.
    """

    def __init__(self, spark: SparkSession, folder: str, vector: DataFrame) -> None:
        super().__init__(spark, folder)
        self.product = TieredTable(
            spark, f"{folder}/product", "i bigint, n_entries bigint, y double", _added
        )
        self._vector = vector

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("i", "j", "v")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.product.write(batch_id, matrix_vector_product(batch_df, self._vector))

    def result(self) -> DataFrame:
        return self.product.read()


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("i").agg(
        *named_columns(n_entries="sum(n_entries)", y="sum(y)")
    )
