"""Ordered sequences and matrices represented as Spark DataFrames."""

import sys

from pyspark import cloudpickle

from ordinal.operators.aggregates import (
    Count,
    Latest,
    Max,
    Min,
    Next,
    Position,
    Previous,
    Sum,
    Total,
)
from ordinal.operators.asof import asof_join
from ordinal.operators.matrix import add, offset, shape, subtract
from ordinal.operators.products import matmul
from ordinal.operators.ranking import rank_against
from ordinal.operators.scan import prefix_count, prefix_sum, scan
from ordinal.operators.selection import kth_value
from ordinal.operators.sequence import to_sequence
from ordinal.operators.sorting import merge_sorted, sort_distinct, sort_sequence
from ordinal.operators.strassen import strassen_matmul
from ordinal.plans.ordering import desc
from ordinal.plans.staging import materialize
from ordinal.session import get_session
from ordinal.sources.matrix_text import read_matrix, write_matrix
from ordinal.sources.sequence_text import read_sequence, write_sequence

__all__ = [
    "Count",
    "Latest",
    "Max",
    "Min",
    "Next",
    "Position",
    "Previous",
    "Sum",
    "Total",
    "add",
    "asof_join",
    "desc",
    "get_session",
    "kth_value",
    "materialize",
    "matmul",
    "merge_sorted",
    "offset",
    "prefix_count",
    "prefix_sum",
    "rank_against",
    "read_matrix",
    "read_sequence",
    "scan",
    "shape",
    "sort_distinct",
    "sort_sequence",
    "strassen_matmul",
    "subtract",
    "to_sequence",
    "write_matrix",
    "write_sequence",
]

# Serialize the few NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
