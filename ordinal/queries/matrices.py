"""Block operations, arithmetic and products on pairs of matrix operands. Side 0 of a pair is A and side 1 is B."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs.matrices import invert_matrices
from ordinal.operators import matrix, products, strassen
from ordinal.plans.staging import create_scratch_folder
from ordinal.sources.tables import load_table

PAIR = ["pair_id"]
OPERAND = ["pair_id", "side"]


def to_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the tall matrix to coordinate format, with one row per cell."""
    return matrix.to_matrix(load_table(spark, sf_dir, "matrix_rows"))


TO_MATRIX_SQL = "SELECT i, generate_subscripts(vals, 1) - 1 AS j, unnest(vals) AS v FROM matrix_rows"


def matrix_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shape of every operand and whether it is dense."""
    return matrix.shape(load_table(spark, sf_dir, "matrix_cells"), OPERAND)


MATRIX_SHAPE_SQL = """
SELECT pair_id, side, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_cells,
       n_cells = n_rows * n_cols AS is_dense
FROM matrix_cells GROUP BY pair_id, side
"""


def matrix_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift every operand three rows down and five columns right."""
    return matrix.offset(load_table(spark, sf_dir, "matrix_cells"), -3, -5)


MATRIX_OFFSET_SQL = "SELECT pair_id, side, i + 3 AS i, j + 5 AS j, v FROM matrix_cells"


def matrix_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split every operand into its four quadrants."""
    return matrix.split_quadrants(load_table(spark, sf_dir, "matrix_cells"), OPERAND)


MATRIX_BLOCK_SQL = """
SELECT pair_id, side, if(i < h, 10, 20) + if(j < h, 1, 2) AS quadrant, i % h AS i, j % h AS j, v
FROM (SELECT *, (2 ** floor(log2(max(greatest(i, j, 1)) OVER (PARTITION BY pair_id, side))))::BIGINT AS h
      FROM matrix_cells)
"""


def matrix_pad(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-pad both operands of each pair to the same power-of-two square shape."""
    return matrix.pad(load_table(spark, sf_dir, "matrix_cells"), OPERAND, common=PAIR)


MATRIX_PAD_SQL = """
WITH sizes AS (
    SELECT DISTINCT pair_id, side, (2 ** ceil(log2(max(greatest(i, j) + 1) OVER (PARTITION BY pair_id))))::BIGINT AS s
    FROM matrix_cells),
grid AS (SELECT *, unnest(range(s)) AS j FROM (SELECT *, unnest(range(s)) AS i FROM sizes))
SELECT pair_id, side, i, j, coalesce(v, 0) AS v FROM grid LEFT JOIN matrix_cells USING (pair_id, side, i, j)
"""


def matrix_assemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the block matrix [[A, B], [-B, -A]] for each pair."""
    cells_df = load_table(spark, sf_dir, "matrix_cells")
    blocks_sql = "struct(0 AS block_i, side AS block_j, v), struct(1 AS block_i, 1 - side AS block_j, -v AS v)"
    return matrix.assemble_blocks(
        cells_df.selectExpr("pair_id", "i", "j", f"inline(array({blocks_sql}))"), PAIR
    )


MATRIX_ASSEMBLE_SQL = """
WITH sized AS (SELECT *, max(i) OVER p + 1 AS h, max(j) OVER p + 1 AS w
               FROM matrix_cells WINDOW p AS (PARTITION BY pair_id))
SELECT pair_id, i, if(side = 0, j, j + w) AS j, v FROM sized
UNION ALL SELECT pair_id, i + h, if(side = 0, j + w, j), -v FROM sized
"""


def matrix_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A + B for each pair."""
    return matrix.add(*_load_operands(spark, sf_dir), PAIR)


MATRIX_ADD_SQL = (
    "SELECT pair_id, i, j, coalesce(sum(v), 0) AS v FROM matrix_cells GROUP BY ALL"
)


def matrix_subtract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A - B for each pair."""
    return matrix.subtract(*_load_operands(spark, sf_dir), PAIR)


MATRIX_SUBTRACT_SQL = "SELECT pair_id, i, j, coalesce(sum(if(side = 0, v, -v)), 0) AS v FROM matrix_cells GROUP BY ALL"


def matrix_hadamard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the element-wise (Hadamard) product of A and B for each pair."""
    return matrix.hadamard(*_load_operands(spark, sf_dir), PAIR)


MATRIX_HADAMARD_SQL = """
SELECT pair_id, i, j, a.v * b.v AS v FROM matrix_cells a JOIN matrix_cells b USING (pair_id, i, j)
WHERE a.side = 0 AND b.side = 1
"""


def summed_area_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the two-dimensional prefix sums of every operand."""
    return matrix.summed_area_table(load_table(spark, sf_dir, "matrix_cells"), OPERAND)


FILLED_CELLS_SQL = f"""
WITH lines AS (SELECT *, unnest(range(n_rows)) AS i FROM ({MATRIX_SHAPE_SQL})),
grid AS (SELECT *, unnest(range(n_cols)) AS j FROM lines)
SELECT pair_id, side, i, j, if(isfinite(v), v, 0) AS v FROM grid LEFT JOIN matrix_cells USING (pair_id, side, i, j)
"""

SUMMED_AREA_TABLE_SQL = f"""
SELECT pair_id, side, i, j, sum(row_sum) OVER (PARTITION BY pair_id, side, j ORDER BY i) AS area_sum
FROM (SELECT *, sum(v) OVER (PARTITION BY pair_id, side, i ORDER BY j) AS row_sum FROM ({FILLED_CELLS_SQL}))
"""


def matmul(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the matrix product of A and B for each pair."""
    return products.matmul(*_load_operands(spark, sf_dir), PAIR)


MATMUL_SQL = """
SELECT a.pair_id, a.i, b.j, sum(a.v * b.v) AS v
FROM matrix_cells a JOIN matrix_cells b ON a.pair_id = b.pair_id AND a.j = b.i
WHERE a.side = 0 AND b.side = 1 AND isfinite(a.v) AND isfinite(b.v) GROUP BY ALL
"""


def matrix_power(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise A to the fourth power for each pair."""
    return products.matrix_power(_load_operands(spark, sf_dir)[0], 4, PAIR)


MATRIX_POWER_SQL = """
WITH a AS (SELECT * FROM matrix_cells WHERE side = 0),
sizes AS (SELECT pair_id, max(greatest(i, j)) + 1 AS s FROM a GROUP BY 1),
grid AS (SELECT *, unnest(range(s)) AS j FROM (SELECT *, unnest(range(s)) AS i FROM sizes)),
dense AS (SELECT pair_id, i, j, if(isfinite(v), v, 0) AS v FROM grid LEFT JOIN a USING (pair_id, i, j)),
squared AS (SELECT x.pair_id, x.i, y.j, sum(x.v * y.v) AS v
            FROM dense x JOIN dense y ON x.pair_id = y.pair_id AND x.j = y.i GROUP BY ALL)
SELECT x.pair_id, x.i, y.j, sum(x.v * y.v) AS v
FROM squared x JOIN squared y ON x.pair_id = y.pair_id AND x.j = y.i GROUP BY ALL
"""


def strassen_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Strassen's seven half-size products and the four resulting quadrants for each pair."""
    return strassen.strassen_products(*_load_operands(spark, sf_dir), PAIR)


def strassen_general(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full product of each pair with Strassen's algorithm, for operands of any shape."""
    return strassen.strassen_matmul(*_load_operands(spark, sf_dir), PAIR)


STRASSEN_GENERAL_SQL = f"""
WITH sizes AS (SELECT pair_id, max(i) FILTER (side = 0) + 1 AS h, max(j) FILTER (side = 1) + 1 AS w
               FROM matrix_cells GROUP BY 1),
grid AS (SELECT *, unnest(range(w)) AS j FROM (SELECT *, unnest(range(h)) AS i FROM sizes))
SELECT pair_id, i, j, coalesce(v, 0) AS v FROM grid LEFT JOIN ({MATMUL_SQL}) USING (pair_id, i, j)
"""


def matrix_inverse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute, validate and write the inverse or pseudoinverse of every operand, quarantining singular operands."""
    return invert_matrices(
        load_table(spark, sf_dir, "matrix_cells"),
        create_scratch_folder(spark, "inverses"),
    )


def _load_operands(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    cells_df = load_table(spark, sf_dir, "matrix_cells")
    return cells_df.where("side = 0"), cells_df.where("side = 1")
