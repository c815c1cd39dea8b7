"""DataFrame-to-DataFrame operators.

A *sequence* has a unique, non-negative position `idx` and a value `val`. A *matrix* has one row per
stored cell, with coordinates `i` and `j` and a value `v`. When an operator takes `by`, those columns
are the grouping keys that identify each sequence or matrix within one table. Column names that start
with an underscore are reserved for internal use.
"""
