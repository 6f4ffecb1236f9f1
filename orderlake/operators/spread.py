"""Tasks whose size does not grow with the table.

A shuffle deals rows to a fixed number of partitions, so a hash aggregate over a
larger table holds more groups in each task.  Where most rows are groups of their
own, or a join makes many rows of one, the number of partitions must follow the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as ``rows`` need, which is the
    number of rows that its tasks will handle."""
    return df.repartition(max(1, -(-rows // rows_per_task)), *keys)
