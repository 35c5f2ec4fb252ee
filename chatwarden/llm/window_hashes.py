"""SimHash fingerprints of sliding word windows, in pure Spark SQL.

All windows with the same start position are computed in one row, by updating the counters
incrementally for each window size. A BIGINT packs eight one-byte counters, so eight such lanes
cover all 64 bits of the word hashes. There is no shuffle, and everything runs in generated code.
"""

from collections.abc import Collection, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

# Sizes are odd to avoid majority-vote ties, except for the one used for the shortest texts. Each
# byte's seventh bit is reserved for the comparison, which limits windows to 63 words.
WINDOW_SIZES = (2, 5, 9, 13, 17, 25, 33, 41, 49, 57)

_LANES = range(8)
_BYTE_LSB_MASK = 0x0101010101010101


def window_fingerprints(
    df: DataFrame, sizes: Collection[int], stride: int
) -> DataFrame:
    """Explode each row into one row per window of `words`, adding `start`, `size`, `fingerprint`.

    `words` is an array of BIGINT hashes, and `sizes` must be a subset of `WINDOW_SIZES`. Windows
    start at multiples of `stride` and lie entirely within the array. A fingerprint bit is set if
    it is set in more than half of the window's hashes.
    """
    base_cols = [*df.columns, "start"]
    last_start = f"greatest(size(words) - {min(sizes)}, 0)"
    windows = df.selectExpr(
        "*", f"explode(sequence(0, {last_start}, {stride})) AS start"
    )
    counters = {f"lane_{lane}": "0L" for lane in _LANES}
    computed_sizes: list[int] = []
    for prev_size, size in pairwise(
        [0, *(size for size in WINDOW_SIZES if size <= max(sizes))]
    ):
        offsets = range(prev_size, size)
        windows = windows.selectExpr(
            "*",
            *(f"coalesce(get(words, start + {i}), 0L) AS word_{i}" for i in offsets),
        )
        passthrough = {
            name: name
            for name in [*base_cols, *(f"print_{size}" for size in computed_sizes)]
        }
        updated_counters = {
            name: " + ".join(
                [expr, *(f"(word_{i} >>> {lane} & {_BYTE_LSB_MASK}L)" for i in offsets)]
            )
            for lane, (name, expr) in enumerate(counters.items())
        }
        windows = _select_with_codegen_barrier(windows, passthrough | updated_counters)
        counters = {name: name for name in counters}
        if size in sizes:
            windows = windows.selectExpr("*", f"{_majority_expr(size)} AS print_{size}")
            computed_sizes.append(size)
    structs = ", ".join(
        f"named_struct('size', {n}, 'fingerprint', print_{n})" for n in computed_sizes
    )
    return windows.selectExpr(*base_cols, f"inline(array({structs}))").filter(
        "start + size <= size(words)"
    )


def _majority_expr(size: int) -> str:
    """Build the majority-vote SQL, biasing each counter to reach 64 iff it exceeds `size` / 2."""
    bias = (64 - (size // 2 + 1)) * _BYTE_LSB_MASK
    return " | ".join(
        f"((((lane_{lane} + {bias}L) >>> 6) & {_BYTE_LSB_MASK}L) << {lane})"
        for lane in _LANES
    )


def _select_with_codegen_barrier(
    df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Select expressions through a generator, so Spark starts a new method in generated code.

    In a single method, the combined steps would exceed the JVM's method size limit for compilation.
    """
    projected = df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))
    return projected.selectExpr("inline(array(struct(*)))")
