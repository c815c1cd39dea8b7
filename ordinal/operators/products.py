"""Classical products and powers of mostly dense matrices. For sparse matrices, see `sparse`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, IntegralType

from ordinal.functions.numbers import is_finite
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.sparse import sparse_matmul
from ordinal.operators.tiles import Extent, TiledMatrices


def matmul(
    a: DataFrame,
    b: DataFrame,
    by: Sequence[str] = (),
    shapes: tuple[Extent, Extent] | None = None,
) -> DataFrame:
    """Multiply each pair of matrices, returning the cells for which both operands store a matching inner index.

    Null, NaN and infinite cells are treated as missing. Stored cells only give a lower bound on the shape, so
    inner dimensions are validated only if `shapes` is given. Integers and decimals are multiplied exactly,
    using a join; cast them to double to use the much faster tiled multiplication.
    """
    check_inner_dimensions(shapes)
    if all(
        isinstance(m.schema["v"].dataType, IntegralType | DecimalType) for m in (a, b)
    ):
        return sparse_matmul(a, b, by)
    left, right = TiledMatrices.of(
        a.where(is_finite("v")), b.where(is_finite("v")), by=by
    )
    return left.times(right).cells()


def matrix_power(m: DataFrame, exponent: int, by: Sequence[str] = ()) -> DataFrame:
    """Zero-pad each matrix to a square, raise it to `exponent`, and return every cell as a double.

    Uses exponentiation by squaring, and keeps the matrices tiled between multiplications.
    """
    if exponent < 1:
        raise ValueError(f"the exponent must be at least 1, not {exponent}")
    (base,) = TiledMatrices.of(
        m.withColumn("v", expr(f"if({is_finite('v')}, double(v), NULL)")), by=by
    )
    power = base
    for bit in f"{exponent:b}"[1:]:
        factor = base if power is base else power.materialized()
        power = factor.times(factor)
        if bit == "1":
            power = power.materialized().times(base)
    size_expr = "max(greatest(i, j)) + 1"
    return power.dense_cells(
        m.groupBy(*quote_all(by)).agg(
            *named_columns(n_rows=size_expr, n_cols=size_expr)
        )
    )


def check_inner_dimensions(shapes: tuple[Extent, Extent] | None) -> None:
    if shapes is not None and shapes[0][1] != shapes[1][0]:
        raise ValueError(
            f"a matrix of shape {shapes[0]} cannot be multiplied by one of shape {shapes[1]}"
        )
