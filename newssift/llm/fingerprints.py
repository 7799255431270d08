"""Document fingerprints for paragraph-level change detection, based on invertible Bloom lookup tables (IBLTs).

A paragraph is a non-blank line; duplicates and ordering are ignored. Each paragraph's 64-bit digest is inserted into
one cell in each of three tables. A cell stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two sketches cancels all shared paragraphs. Peeling then repeatedly recovers the digest from a pure
(single-digest) cell and removes it from its other cells (Goodrich and Mitzenmacher, "Invertible Bloom lookup tables",
2011). A 96-cell fingerprint can recover about 50 differing paragraphs, regardless of text length. If peeling fails,
both sketches are rebuilt with four times as many cells.

Only non-empty cells are stored. Everything is a column expression, so it runs in the JVM without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import bind

CELLS_PER_TABLE = 32

_NUM_TABLES = 3
_GROWTH_FACTOR = 4
# The largest sketch has a billion cells, far more than the number of paragraphs a Spark string can hold.
_MAX_RETRIES = 12
# Each pass peels all pure cells. If decoding doesn't finish within this many passes, the sketch is overloaded.
_PEELING_PASSES = 24

_CELL_FIELDS = ("index", "count", "digests", "checksums")
_CELL_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _CELL_FIELDS)}>"
_PEELING_STATE_TYPE = f"struct<cells: array<{_CELL_TYPE}>, removed: array<bigint>, added: array<bigint>, moving: boolean, width: int>"


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    Equal texts have equal fingerprints. Null, empty and blank texts get the empty fingerprint. All rows are preserved.
    """
    return docs.withColumn("fingerprint", fingerprint(sketch_text(F.col("text"))))


def compare_versions(pairs_df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add a ``changes`` struct that diffs two text columns (see :func:`changes`). Null text is treated as empty."""
    return pairs_df.withColumn(
        "changes", changes(sketch_text(F.col(old_col)), sketch_text(F.col(new_col)))
    )


def split_paragraphs(text: Column) -> Column:
    """Split text into non-blank lines, trimming spaces, tabs and carriage returns."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    return F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Return the digest that identifies a paragraph in the output of :func:`changes`."""
    return F.xxhash64(paragraph)


def sketch_text(text: Column) -> Column:
    """Return a struct of the text's distinct paragraph ``digests`` and the ``cells`` of their minimum-size sketch."""
    digests = F.array_distinct(F.transform(split_paragraphs(text), paragraph_digest))
    width = F.lit(CELLS_PER_TABLE)
    return bind(
        digests,
        lambda digests: F.struct(
            digests.alias("digests"), _build_sketch(digests, width).alias("cells")
        ),
    )


def fingerprint(text_sketch: Column) -> Column:
    """Serialize the cells of a :func:`sketch_text` result to a string of at most about 3 kB."""
    cells = F.transform(
        text_sketch["cells"],
        lambda cell: F.concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return F.concat_ws(",", F.lit(f"{_NUM_TABLES}x{CELLS_PER_TABLE}"), cells)


def changes(old: Column, new: Column) -> Column:
    """Compute the paragraph-level diff between two :func:`sketch_text` results.

    Returns a struct with the ``removed`` and ``added`` paragraph digests, the number of ``cells`` needed to recover
    them, and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def compute_diff(old: Column, new: Column) -> Column:
        def try_decode(state: Column, width: Column) -> Column:
            difference = _subtract_sketches(
                _cells_for_width(old, width), _cells_for_width(new, width)
            )
            exceeds_capacity = (
                F.abs(F.size(old["digests"]) - F.size(new["digests"]))
                > _NUM_TABLES * width
            )
            return F.when(_is_fully_decoded(state) | exceeds_capacity, state).otherwise(
                _peel_sketch(difference, width)
            )

        def build_result(state: Column) -> Column:
            old_count = F.size(old["digests"])
            jaccard = F.try_divide(
                old_count - F.size(state["removed"]), old_count + F.size(state["added"])
            )
            num_cells = (_NUM_TABLES * state["width"]).alias("cells")
            return F.struct(
                *_diff_columns(state),
                num_cells,
                F.coalesce(jaccard, F.lit(1.0)).alias("likeness"),
            )

        widths = F.lit(
            [
                CELLS_PER_TABLE * _GROWTH_FACTOR**retry
                for retry in range(_MAX_RETRIES + 1)
            ]
        )
        return F.aggregate(
            widths, F.lit(None).cast(_PEELING_STATE_TYPE), try_decode, build_result
        )

    return bind(old, lambda old: bind(new, lambda new: compute_diff(old, new)))


def diff_fingerprints(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Recover ``removed`` and ``added`` digests from two fingerprints; null if either is null or they differ too much."""
    difference = _subtract_sketches(
        _parse_fingerprint(old_fingerprint), _parse_fingerprint(new_fingerprint)
    )
    state = _peel_sketch(difference, F.lit(CELLS_PER_TABLE))
    return bind(
        state,
        lambda state: F.when(_is_fully_decoded(state), F.struct(*_diff_columns(state))),
    )


def _cell(*values: Column) -> Column:
    return F.struct(
        *(
            value.cast("bigint").alias(name)
            for name, value in zip(_CELL_FIELDS, values, strict=True)
        )
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return one update per digest and table, each to be added to the cell at its index."""

    def updates_for_digest(digest: Column) -> Column:
        indexes = (
            table * width + F.pmod(F.xxhash64(digest, F.lit(table)), width)
            for table in range(_NUM_TABLES)
        )
        return F.array(
            *(_cell(index, F.lit(sign), digest, _checksum(digest)) for index in indexes)
        )

    return F.flatten(F.transform(digests, updates_for_digest))


def _aggregate_cells(updates: Column) -> Column:
    """Aggregate updates by cell index and return the non-empty cells in index order."""

    def merge_cells(acc: Column, update: Column) -> Column:
        xor_fields = (
            acc[name].bitwiseXOR(update[name]) for name in ("digests", "checksums")
        )
        return _cell(acc["index"], acc["count"] + update["count"], *xor_fields)

    def aggregate_sorted(sorted_updates: Column) -> Column:
        def is_group_start(position: Column) -> Column:
            return ~F.get(sorted_updates, position - 1)["index"].eqNullSafe(
                F.get(sorted_updates, position)["index"]
            )

        def aggregate_groups(bounds: Column) -> Column:
            def reduce_group(start: Column, group_index: Column) -> Column:
                return F.aggregate(
                    F.slice(
                        sorted_updates, start + 2, bounds[group_index + 1] - start - 1
                    ),
                    sorted_updates[start],
                    merge_cells,
                )

            return F.transform(
                F.slice(bounds, 1, F.greatest(F.size(bounds) - 1, F.lit(0))),
                reduce_group,
            )

        return bind(
            F.filter(
                F.sequence(F.lit(0), F.array_size(sorted_updates)), is_group_start
            ),
            aggregate_groups,
        )

    return F.filter(
        bind(F.sort_array(updates), aggregate_sorted),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _aggregate_cells(_cell_updates(digests, 1, width))


def _cells_for_width(text_sketch: Column, width: Column) -> Column:
    return F.when(width == CELLS_PER_TABLE, text_sketch["cells"]).otherwise(
        _build_sketch(text_sketch["digests"], width)
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = F.transform(
        new,
        lambda cell: _cell(
            cell["index"], -cell["count"], cell["digests"], cell["checksums"]
        ),
    )
    return _aggregate_cells(F.concat(old, negated))


def _peel_sketch(difference: Column, width: Column) -> Column:
    """Peel a sketch difference, returning the recovered digests and any undecoded ``cells``."""

    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "moving": made_progress,
            "width": width,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                cell["checksums"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        cells = state["cells"]

        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            remaining = _aggregate_cells(
                F.concat(
                    cells,
                    _cell_updates(removed, -1, width),
                    _cell_updates(added, 1, width),
                )
            )
            made_progress = F.size(removed) + F.size(added) > 0
            return make_state(
                remaining,
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                made_progress,
            )

        pure_digests = F.array(
            find_pure_digests(cells, 1), find_pure_digests(cells, -1)
        )
        return F.when(
            state["moving"] & (F.size(cells) > 0), bind(pure_digests, remove_digests)
        ).otherwise(state)

    empty_digests = F.array().cast("array<bigint>")
    passes = F.sequence(F.lit(1), F.lit(_PEELING_PASSES))
    return F.aggregate(
        passes,
        make_state(difference, empty_digests, empty_digests, F.lit(True)),
        peel_once,
    )


def _is_fully_decoded(state: Column) -> Column:
    return F.array_size(state["cells"]).eqNullSafe(0)


def _diff_columns(state: Column) -> list[Column]:
    return [F.sort_array(state[name]).alias(name) for name in ("removed", "added")]


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        return _cell(
            *(
                F.conv(F.split_part(text, F.lit(":"), F.lit(i + 1)), 16, -10)
                for i in range(len(_CELL_FIELDS))
            )
        )

    return F.transform(F.regexp_extract_all(serialized, F.lit(",([^,]+)")), parse_cell)
