"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (IBLTs).

Each paragraph digest is added to one cell in each of three hash tables. A cell stores the count of
its digests, their XOR and the XOR of their checksums. Subtracting two sketches cancels all shared
paragraphs. A pure cell holds a single digest, which can be recovered and removed from its other
cells to expose more pure cells (Goodrich and Mitzenmacher, 2011). If this peeling stalls, the
sketches are rebuilt at four times the size.

All operations are row-level Spark SQL expressions, so comparing versions needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import unwrap_row, wrap_row

DEFAULT_SKETCH_WIDTH = 8

_NUM_HASH_TABLES = 3
_GROWTH, _ATTEMPTS, _PEELS = 4, 13, 40
_LOW_32_BITS_MASK = (1 << 32) - 1
_CELL_SCHEMA = "struct<count: bigint, digest: bigint, check: int>"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("check")
    )


def _merge_cells(left: Column, right: Column, count: Column) -> Column:
    digest, checksum = (
        left[name].bitwiseXOR(right[name]) for name in ("digest", "check")
    )
    return _make_cell(count, digest, checksum)


def _subtract_sketches(left: Column, right: Column) -> Column:
    return F.zip_with(
        left, right, lambda a, b: _merge_cells(a, b, a["count"] - b["count"])
    )


def hash_paragraphs(text: Column) -> Column:
    """Return the XXH64 digest of each distinct line, trimming spaces and skipping blank lines."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), r"[\n\r]"), lambda line: F.trim(line)
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def _entries(digests: Column, sign: int = 1) -> Column:
    """Convert each digest to a single-entry cell with a count of ``sign``."""
    return F.transform(
        digests,
        lambda digest: _make_cell(F.lit(sign).cast("long"), digest, F.hash(digest)),
    )


def _build_sketch(entries: Column, width: Column) -> Column:
    """Sum ``entries`` into three tables of ``width`` cells. Both arguments must be cheap to evaluate.

    Sorting packed (cell, entry) keys groups entries by cell, each group preceded by a sentinel key
    with entry 0. This takes O(n log n) time rather than O(entries * cells).
    """
    empty_cell = _make_cell(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_SCHEMA)
    n_cells = width * _NUM_HASH_TABLES

    def build_sort_keys(entry: Column, index: Column) -> Column:
        hashes = (
            F.xxhash64(entry["digest"], width + table)
            for table in range(_NUM_HASH_TABLES)
        )
        cell_indices = (
            F.pmod(hashed, width) + width * table for table, hashed in enumerate(hashes)
        )
        return F.array(
            *(F.shiftleft(cell_index, 32) + index + 1 for cell_index in cell_indices)
        )

    def aggregate_cells(sorted_keys: Column, offsets: Column) -> Column:
        def add_entry(acc: Column, position: Column) -> Column:
            entry = entries[sorted_keys[position].bitwiseAND(_LOW_32_BITS_MASK) - 1]
            return _merge_cells(acc, entry, acc["count"] + entry["count"])

        def sum_cell_entries(cell_index: Column) -> Column:
            first = offsets[cell_index] + 1
            last = offsets[cell_index + 1] - 1
            cell = F.aggregate(F.sequence(first, last), empty_cell, add_entry)
            return F.when(first <= last, cell).otherwise(empty_cell)

        return F.transform(F.sequence(F.lit(0), n_cells - 1), sum_cell_entries)

    def build_cells(sorted_keys: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(sorted_keys) - 1)
        sentinel_offsets = F.filter(
            positions, lambda i: sorted_keys[i].bitwiseAND(_LOW_32_BITS_MASK) == 0
        )
        return _evaluate_once(
            sentinel_offsets, lambda offsets: aggregate_cells(sorted_keys, offsets)
        )

    sentinels = F.sequence(
        F.lit(0).cast("long"), F.shiftleft(n_cells, 32), F.lit(1 << 32)
    )
    return _evaluate_once(
        F.sort_array(
            F.concat(sentinels, F.flatten(F.transform(entries, build_sort_keys)))
        ),
        build_cells,
    )


def _peel_sketch(difference: Column) -> Column:
    """Decode the difference of two sketches into entries, or return null if peeling stalls."""

    def make_state(cells: Column, decoded: Column, made_progress: Column) -> Column:
        return F.struct(
            cells.alias("cells"), decoded.alias("found"), made_progress.alias("moving")
        )

    def find_pure_entries(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["count"] == sign) & (c["check"] == F.hash(c["digest"]))
        )
        return _entries(F.array_distinct(pure_cells["digest"]), sign)

    def peel_once(state: Column, _: Column) -> Column:
        cells = state["cells"]
        width = F.floor(F.size(cells) / _NUM_HASH_TABLES)

        def remove_entries(entries: Column) -> Column:
            made_progress = F.size(entries) > 0
            remaining = F.when(
                made_progress, _subtract_sketches(cells, _build_sketch(entries, width))
            ).otherwise(cells)
            return make_state(
                remaining, F.concat(state["found"], entries), made_progress
            )

        next_state = _evaluate_once(
            F.concat(find_pure_entries(cells, 1), find_pure_entries(cells, -1)),
            remove_entries,
        )
        return F.when(state["moving"], next_state).otherwise(state)

    def extract_result(final_state: Column) -> Column:
        is_empty = F.forall(
            final_state["cells"], lambda c: (c["count"] == 0) & (c["digest"] == 0)
        )
        return F.when(is_empty, final_state["found"])

    cells_type = f"array<{_CELL_SCHEMA}>"
    initial_state = make_state(difference, F.array(), F.lit(True))
    typed_state = initial_state.cast(
        f"struct<cells: {cells_type}, found: {cells_type}, moving: boolean>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELS)), typed_state, peel_once, extract_result
    )


def _serialize_sketch(sketch: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        serialized = F.concat_ws(
            ":", *(cell[name] for name in ("count", "digest", "check"))
        )
        return F.when(cell["count"] > 0, serialized).otherwise("")

    return F.array_join(F.transform(sketch, serialize_cell), ",")


def _deserialize_sketch(fingerprint: Column) -> Column:
    def deserialize_cell(text: Column) -> Column:
        parts = F.split(F.when(text == "", "0:0:0").otherwise(text), ":")
        return _make_cell(parts[0], parts[1], parts[2]).cast(_CELL_SCHEMA)

    return F.transform(F.split(fingerprint, ","), deserialize_cell)


def _summarize_diff(decoded: Column, n_old_paragraphs: Column) -> Column:
    """Return the ``removed`` and ``added`` digests and the Jaccard similarity (``likeness``)."""

    def get_digests(sign: int) -> Column:
        return F.sort_array(
            F.filter(decoded, lambda entry: entry["count"] == sign)["digest"]
        )

    removed, added = get_digests(1), get_digests(-1)
    intersection_size = n_old_paragraphs - F.array_size(removed)
    union_size = n_old_paragraphs + F.array_size(added)
    similarity = F.when(union_size == 0, 1.0).otherwise(
        F.try_divide(intersection_size, union_size)
    )
    return F.struct(
        removed.alias("removed"), added.alias("added"), similarity.alias("likeness")
    )


def fingerprint(text: Column, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Return a text's sketch serialized as a string. Null and blank texts give the same empty sketch.

    The sketch size depends on ``width``, not on the text length. Up to about ``width`` changed
    paragraphs can usually be recovered from it.
    """
    width_col = F.lit(width).cast("long")
    return _evaluate_once(
        _entries(hash_paragraphs(text)),
        lambda entries: _serialize_sketch(_build_sketch(entries, width_col)),
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute ``removed``, ``added`` and ``likeness`` from two fingerprints of the same width.

    The original texts are not needed. All three fields are null if the difference is too large to
    decode at that width.
    """
    old_total_count = F.aggregate(
        _deserialize_sketch(old)["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    decoded = _peel_sketch(
        _subtract_sketches(_deserialize_sketch(old), _deserialize_sketch(new))
    )
    return _evaluate_once(
        decoded,
        lambda entries: _summarize_diff(entries, old_total_count / _NUM_HASH_TABLES),
    )


def compare_texts(
    old: Column, new: Column, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Diff two texts as in :func:`compare_fingerprints`, retrying with wider sketches on failure."""

    def compare_entries(pair: Column) -> Column:
        def try_decode(decoded: Column, sketch_width: Column) -> Column:
            has_capacity = sketch_width * _NUM_HASH_TABLES >= F.abs(
                F.size(pair[0]) - F.size(pair[1])
            )
            sketches = F.transform(
                pair, lambda entries: _build_sketch(entries, sketch_width)
            )
            peeled = _peel_sketch(
                _evaluate_once(
                    sketches,
                    lambda sketch_pair: _subtract_sketches(
                        sketch_pair[0], sketch_pair[1]
                    ),
                )
            )
            return F.when(decoded.isNull() & has_capacity, peeled).otherwise(decoded)

        widths = F.lit([width * _GROWTH**n for n in range(_ATTEMPTS)]).cast(
            "array<bigint>"
        )
        null_entries = F.lit(None).cast(f"array<{_CELL_SCHEMA}>")
        return F.aggregate(
            widths,
            null_entries,
            try_decode,
            lambda decoded: _summarize_diff(decoded, F.size(pair[0])),
        )

    texts = F.array(old.cast("string"), new.cast("string"))
    return _evaluate_once(
        F.transform(texts, lambda text: _entries(hash_paragraphs(text))),
        compare_entries,
    )


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add a paragraph-level diff of the text columns ``old_col`` and ``new_col`` to each row.

    Adds ``old_fingerprint``, ``new_fingerprint``, the sorted digests of the ``removed`` and
    ``added`` paragraphs, and ``likeness``, the Jaccard similarity of the two paragraph sets. These
    replace any columns with the same names. Null texts are treated as empty, two empty texts have
    a similarity of 1, and duplicating or moving a paragraph is not a change. Long texts are not
    truncated. Duplicate rows get the same result, and empty input returns no rows.
    """
    old_text = F.col(old_col)
    new_text = F.col(new_col)
    diff_df = wrap_row(
        df,
        old=fingerprint(old_text, width),
        new=fingerprint(new_text, width),
        changes=compare_texts(old_text, new_text, width),
    )
    diff_cols = {
        name: F.col("changes")[name] for name in ("removed", "added", "likeness")
    }
    return unwrap_row(
        diff_df, old_fingerprint=F.col("old"), new_fingerprint=F.col("new"), **diff_cols
    )
