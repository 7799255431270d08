"""Column expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing ``doc_id``. Any system with CRC-32 can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")
