"""Spark literals for small Python collections, sent to the JVM in one call and evaluated without a Python worker."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from JSON-serializable values. Constant folding means the JSON is parsed only once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from JSON-serializable rows."""
    row_type = StructType.fromDDL(schema)
    records = (dict(zip(row_type.names, row, strict=True)) for row in rows)
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(literal_array(records, row_type.simpleString()))
    )
