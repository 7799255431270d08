"""Pre-filter documents by id to avoid shuffling the text of non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.sources.workspace import materialize

# Maximum number of 64-bit words in the bitmap, which caps the broadcast at 16 MB of keys and bits.
_BITMAP_WORDS = 1 << 20


class IdFilter:
    """A fixed-size, single-hash Bloom filter over a DataFrame's ``doc_id`` values.

    There are no false negatives. The false positive rate is about 1 in 70 for a million ids and rises as the bitmap
    fills up. The filter is only an optimization and must be followed by an exact check.
    """

    def __init__(self, ids_df: DataFrame):
        bitmap_df = ids_df.groupBy(_word_index().alias("_bitmap_word")).agg(
            F.bit_or(_bit_mask()).alias("_bitmap_bits")
        )
        self._words = materialize(bitmap_df, "bitmap")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``doc_id`` into possible matches and definite non-matches."""
        probed_df = df.join(
            F.broadcast(self._words), _word_index() == F.col("_bitmap_word"), "left"
        )
        is_set = F.coalesce("_bitmap_bits", F.lit(0)).bitwiseAND(_bit_mask()) != 0
        return probed_df.filter(is_set).drop(*self._words.columns), probed_df.filter(
            ~is_set
        ).drop(*self._words.columns)


def _id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"))


def _word_index() -> Column:
    return F.pmod(F.shiftright(_id_hash(), 6), F.lit(_BITMAP_WORDS))


def _bit_mask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(_id_hash(), F.lit(64)).cast("int")
    )
