"""Line tables: one row per collected text line with ``seq``, ``file``, ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrand.operators.prefix import DEFAULT_BUCKET_WIDTH, running_sums


def number_lines(lines: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per line with its 1-based ``line_no`` within its file, in
    ``seq`` order.  Empty and space-only lines are kept; values are unchanged.

    A single file may hold a large share of all lines, so numbering uses the
    bucketed running count instead of one window per file.
    """
    numbered = running_sums(lines.select("file", "seq", "value"), ["file"], ["seq"],
                            {"line_no": F.lit(1).cast("bigint")}, width)
    return numbered.select("file", "line_no", "seq", "value")
