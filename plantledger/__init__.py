"""plantledger: purchasing, stock and field-log analytics for plant nurseries on Spark.

The package is a set of functions from DataFrames to DataFrames.  Tables are
read from Parquet (or legacy CSV exports), joined into denormalized views,
searched and summarized by the reports in :mod:`plantledger.plans`, repaired by
:mod:`plantledger.operators.integrity`, and changed set-wise by the operators in
:mod:`plantledger.operators.changes` and :mod:`plantledger.operators.receiving`.
Field logs can also be followed as Structured Streaming queries
(:mod:`plantledger.streaming`).
"""

__all__ = ["schema"]
