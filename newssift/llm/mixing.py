"""Mix sources according to target weights using a low-discrepancy schedule.

The mix is a sequence of slots with equal word counts. Slot ``i`` is assigned to the source whose share of the unit
interval contains the fractional part of ``i`` times the golden ratio. These points are spread so evenly that, in any
range of slots, each source is within a few slots of its share. The ratio is rounded to a fraction with the slot count
as its denominator, so the points are equally spaced and each source gets exactly the slots it needs. Each source's
documents are reshuffled every epoch, concatenated and split into blocks; its n-th slot gets its n-th block.

Planning shuffles only ids and sizes, and each source is sorted in buckets, so no task sorts an entire source.
Source metadata also stays in a DataFrame, so every website can be its own source. Everything runs in the JVM.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.literals import literal_array, literal_table
from newssift.llm.columns import text_or_empty, row_struct
from newssift.operators.skew import join_null_safe, skew_aware_join
from newssift.sources.workspace import materialize

# Either a mapping keyed by source name, or a function of the source index (sorted by name, nulls last).
Weights = Mapping[str | None, float] | Callable[[Column], Column]

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 64
_BUCKETS_PER_PARTITION = 2
_POINTS_PER_RUN = 10_000
_DOCUMENT_COLUMNS = ["doc_id", "source"]


def cyclic_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to sources sorted by name, nulls last."""
    return lambda index: literal_array(weights, "double")[index % len(weights)]


def solve_words_per_weight(
    total_words: float, totals_at_rate: Callable[[float], tuple[int, float]]
) -> float:
    """Find the rate that allocates ``total_words`` when each source gets ``weight * rate`` words, up to its capacity.

    ``totals_at_rate`` returns the total words of the capped sources and the total weight of the uncapped ones. Every
    iteration but the last halves that weight or the remaining words, so convergence is fast. If all sources are
    capped, some words remain unallocated.
    """
    rate = 0.0
    while True:
        capped_words, uncapped_weight = totals_at_rate(rate)
        if (
            not uncapped_weight
            or (next_rate := (total_words - capped_words) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride near the golden fraction of ``num_slots`` that is coprime to it and spreads points most evenly.

    The discrepancy is bounded by the sum of the continued fraction terms of ``stride / num_slots``.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend, divisor = 0, num_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal = round(num_slots * _GOLDEN_FRACTION)
    candidates = sorted(
        range(max(ideal - _MAX_STRIDE_CANDIDATES, 1), ideal + _MAX_STRIDE_CANDIDATES),
        key=lambda stride: abs(stride - ideal),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=discrepancy_bound,
    )


class SourceMixer:
    """Build a mix of ``share`` times the corpus word count, using each document at most ``max_epochs`` times.

    Words are split on ASCII whitespace. Null or blank texts have no words and are never sampled; long texts span
    multiple blocks. Null is treated as a regular source, and sources missing from ``weights`` get zero weight. Rows
    with the same id and source, including those with a null id, count as one document of their combined size and are
    sampled together. Shuffle ties are broken by id, so the same input and ``seed`` produce the same mix on any
    cluster. Empty input produces an empty mix.

    Words beyond a source's capacity are redistributed to the other sources by weight. Weights are rounded to 18 decimal
    places. Blocks contain ``block_words`` words, except for each source's last block, which is truncated at its target.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 1024,
        seed: int = 0,
    ):
        self._docs = docs
        self._block_words = block_words
        self._seed = seed
        word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        grouped_docs = sizing.spread(docs.select("doc_id", _source(), "text")).groupBy(
            *_DOCUMENT_COLUMNS
        )
        self._sizes = materialize(
            grouped_docs.agg(F.sum(word_count).alias("size")), "sizes"
        )
        self._buckets = _BUCKETS_PER_PARTITION * sizing.shuffle_partitions(docs)

        sources = materialize(_with_source_weights(self._sizes, weights), "weights")
        stats = sources.agg(
            F.sum("source_size"), F.sum("documents"), F.min("weight")
        ).first()
        total_words, total_docs, min_weight = (value or 0 for value in stats)
        if min_weight < 0:
            raise ValueError("weights must not be negative")
        target = _target_words(sources, share * total_words, max_epochs)
        quota = F.bround(target).cast("bigint")
        num_buckets = F.ceil(self._buckets * F.col("documents") / total_docs)
        num_slots = F.ceil(quota / block_words)
        allocations = sources.withColumns(
            {
                "target": target,
                "quota": quota,
                "slots": num_slots,
                "buckets": num_buckets,
            }
        )
        first_point, self._slots = _running_total(allocations, F.col("slots"))
        self._sources = materialize(
            allocations.withColumn("first_point", first_point), "sources"
        )

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with its ``source_index`` (in name order) and its ``block`` index within that source.

        Slot ``i`` maps to point ``i * stride % num_slots``, and cumulative shares give each source a range of points.
        The mapping is one-to-one, so the stride's modular inverse converts a range to its slots without a search.
        """
        num_slots = max(self._slots, 1)
        last_point = F.col("first_point") + F.col("slots") - 1
        run_starts = F.explode(
            F.sequence("first_point", last_point, F.lit(_POINTS_PER_RUN))
        )
        runs = self._sources.filter(F.col("slots") > 0).withColumn("start", run_starts)
        num_partitions = min(
            math.ceil(num_slots / _POINTS_PER_RUN), sizing.shuffle_partitions(runs)
        )
        point = F.explode(
            F.sequence(
                "start", F.least(F.col("start") + _POINTS_PER_RUN - 1, last_point)
            )
        ).alias("point")
        points = runs.repartition(num_partitions, "start").select("source_index", point)
        # Cast to decimal because the product can overflow 64 bits.
        slot = (
            F.col("point").cast("decimal(18, 0)")
            * pow(golden_ratio_stride(num_slots), -1, num_slots)
            % num_slots
        )
        assignments = materialize(
            points.select(slot.cast("bigint").alias("slot"), "source_index"), "slots"
        )

        bucket = F.floor(F.col("slot") / math.ceil(num_slots / self._buckets))
        ranked = _with_running_total(
            assignments, ["source_index"], bucket, ["slot"], F.lit(1)
        )
        return ranked.select("slot", "source_index", F.col("before").alias("block"))

    def spans(self) -> DataFrame:
        """Return the mix as document spans: a start (``first_word``), length (``words``), ``slot`` and slot ``offset``.

        The other columns are ``doc_id``, ``source`` and the zero-based ``epoch``.
        """
        start = F.col("start")
        end = F.col("end")
        block_size = F.lit(self._block_words)
        block_ids = F.sequence(
            F.call_function("div", start, block_size),
            F.call_function("div", end - 1, block_size),
        )
        doc_blocks = self._laid_end_to_end().withColumn("block", F.explode(block_ids))
        block_start = F.col("block") * block_size
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + block_size)
        return doc_blocks.join(self.schedule(), ["source_index", "block"]).select(
            "slot",
            (span_start - block_start).alias("offset"),
            *_DOCUMENT_COLUMNS,
            "epoch",
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per document."""
        words_taken = (
            self.spans().groupBy(*_DOCUMENT_COLUMNS).agg(F.sum("words").alias("taken"))
        )
        doc_stats = join_null_safe(
            skew_aware_join(self._sizes, self._sources, ["source"]),
            words_taken,
            _DOCUMENT_COLUMNS,
            "left",
        )
        return doc_stats.select(
            *_DOCUMENT_COLUMNS,
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row, with all columns unchanged, once for every time it is sampled.

        The last document sampled from a source may be truncated, and counts only if at least half of it is used.
        """
        copies = (
            self.usage()
            .filter(F.col("taken") > 0)
            .withColumn("copies", F.round(F.col("taken") / F.col("size")))
        )
        copies = materialize(
            copies.select(*_DOCUMENT_COLUMNS, F.col("copies").cast("int")), "copies"
        )
        # Use a shuffle hash join to avoid sorting the texts.
        rows = self._docs.select("doc_id", _source(), row_struct())
        sampled = join_null_safe(rows, copies.hint("shuffle_hash"), _DOCUMENT_COLUMNS)
        return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))

    def _laid_end_to_end(self) -> DataFrame:
        """Return one row per sampled document and epoch, with its ``start`` and ``end`` word offsets in its source."""
        eligible = skew_aware_join(
            self._sizes.filter(F.col("size") > 0),
            self._sources.filter(F.col("quota") > 0),
            ["source"],
        )
        epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)
        doc_epochs = eligible.withColumn("epoch", F.explode(epochs))
        doc_epochs = doc_epochs.withColumn(
            "draw",
            F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(self._seed)), 12),
        )
        bucket = F.floor(F.col("draw") / 2**52 * F.col("buckets"))
        with_offsets = _with_running_total(
            doc_epochs,
            ["source_index", "epoch"],
            bucket,
            ["draw", "doc_id"],
            F.col("size"),
        )
        start = F.col("epoch") * F.col("source_size") + F.col("before")
        end = F.least(start + F.col("size"), "quota")
        sampled = with_offsets.filter(start < end)
        return sampled.select(
            *_DOCUMENT_COLUMNS,
            "source_index",
            "epoch",
            start.alias("start"),
            end.alias("end"),
        )


def _source() -> Column:
    return F.make_valid_utf8(F.col("source").cast("string")).alias("source")


def _with_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each ``source`` with its totals, ``source_index``, ``weight`` and range partition id (``name_range``)."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    partitioned = totals.repartitionByRange(F.asc_nulls_last("source")).withColumn(
        "name_range", F.spark_partition_id()
    )
    sources = materialize(partitioned, "names")
    index, _ = _running_total(sources, F.lit(1))
    sources = sources.withColumn("source_index", index)
    if callable(weights):
        weighted = sources.withColumn("weight", weights(F.col("source_index")))
    else:
        weight_lookup = literal_table(
            doc_sizes.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = skew_aware_join(sources, weight_lookup, ["source"], "left")
    # Use decimals because, unlike doubles, their sum doesn't depend on task completion order.
    return weighted.withColumn(
        "weight", F.coalesce("weight", F.lit(0)).cast("decimal(38, 18)")
    )


def _target_words(sources: DataFrame, total_words: float, max_epochs: int) -> Column:
    """Return each source's share of ``total_words``, capped at ``max_epochs`` times its size."""
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")

    def totals_at_rate(rate: float) -> tuple[int, float]:
        is_capped = capacity <= rate * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        return capped_words or 0, float(uncapped_weight or 0)

    return F.least(
        solve_words_per_weight(total_words, totals_at_rate) * weight, capacity
    )


def _running_total(sources: DataFrame, amount: Column) -> tuple[Column, int]:
    """Return the exclusive prefix sum and total of ``amount``. Collects at most one row per shuffle partition."""
    totals = dict(sources.groupBy("name_range").agg(F.sum(amount)).collect())
    offsets = itertools.accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    running_sum = F.sum(amount).over(
        Window.partitionBy("name_range").orderBy(F.asc_nulls_last("source"))
    )
    return literal_array(offsets, "bigint")[
        F.col("name_range")
    ] + running_sum - amount, sum(totals.values())


def _with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum per group. ``bucket`` must be non-decreasing in ``order_cols``."""
    df = df.withColumns({"bucket": bucket, "amount": amount})

    def exclusive_prefix_sum(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - F.col("amount")

    bucket_totals = df.groupBy(*group_cols, "bucket").agg(
        F.sum("amount").alias("amount")
    )
    offsets = bucket_totals.select(
        *group_cols,
        "bucket",
        exclusive_prefix_sum(group_cols, ["bucket"]).alias("offset"),
    )
    with_offsets = df.join(offsets, [*group_cols, "bucket"])
    return with_offsets.withColumn(
        "before",
        F.col("offset") + exclusive_prefix_sum([*group_cols, "bucket"], order_cols),
    )
