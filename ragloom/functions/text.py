"""Text expressions: character windows and Unicode white space handling.

Lengths and positions count Unicode code points, as Spark's ``length`` and
``substring`` do; a CRLF is two characters and a byte-order mark is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = 500
CHUNK_OVERLAP = 100
MIN_CHUNK_CHARS = 50

# Characters treated as white space when stripping or collapsing question
# text: Unicode separators (\p{Z}: space, no-break space, ideographic space,
# ...) plus the ASCII and Unicode control white space (tab, newlines, vertical
# tab, form feed, next line, file/group/record/unit separators).
WHITESPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"


def window_starts(text: Column, size: int, overlap: int, min_length: int = 0) -> Column:
    """Zero-based start offsets of the windows kept for ``text``.

    Windows start at 0, ``step``, ``2*step``, ... (``step = size - overlap``)
    while the start is inside the text, and run up to ``size`` characters.
    Only windows longer than ``min_length`` are kept; because every window but
    the last is ``size`` long, that bounds the last start at
    ``length - min_length - 1``.  NULL or too short text gives an empty array.
    """
    if not 0 <= overlap < size:
        raise ValueError(f"overlap must satisfy 0 <= overlap < size, got size={size}, overlap={overlap}")
    if min_length >= size:
        raise ValueError("min_length must be below the window size")
    step = size - overlap
    n = F.length(text)
    last_start = n - F.lit(min_length + 1)
    return F.when(
        n > F.lit(min_length), F.sequence(F.lit(0), last_start, F.lit(step))
    ).otherwise(F.array().cast("array<int>"))


def explode_windows(df: DataFrame, text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    min_length: int = 0, index_col: str = "chunk_index", window_col: str = "chunk",
                    length_col: str = "chunk_length", drop_text: bool = True) -> DataFrame:
    """One row per kept window of ``df[text]`` with its position and length.

    The generator emits only start offsets; the window text is a plain
    ``substring`` afterwards, so no per-document array of strings is built.
    """
    others = [c for c in df.columns if not (drop_text and c == text)]
    exploded = df.select(*others, F.col(text).alias("__text"),
                         F.posexplode(window_starts(F.col(text), size, overlap, min_length))
                         .alias(index_col, "__start"))
    exploded = exploded.withColumn(window_col, F.expr(f"substring(__text, __start + 1, {int(size)})"))
    exploded = exploded.withColumn(length_col, F.length(window_col))
    return exploded.drop("__text", "__start")


def strip_whitespace(col: Column) -> Column:
    """Removes leading and trailing Unicode white space, keeping inner text."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalise_whitespace(col: Column) -> Column:
    """Lower-cases, turns every run of white space into one space and trims."""
    collapsed = F.regexp_replace(F.lower(col), rf"{WHITESPACE_CLASS}+", " ")
    return strip_whitespace(collapsed)
