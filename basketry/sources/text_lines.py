"""Text output: one line per record."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text files, one line per row, in parallel.

    Each task writes its own part file; nothing is collected to the driver.
    """
    if len(lines.columns) != 1:
        raise ValueError("write_lines expects exactly one string column")
    lines.write.mode("errorifexists").text(path)
