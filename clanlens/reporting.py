"""Helpers for writing job diagnostics to the ``clanlens`` logger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

log = logging.getLogger("clanlens")

MAX_LOGGED_ROWS = 50


def log_table(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows under a title, with the total row count if truncated."""
    rows = df.take(MAX_LOGGED_ROWS + 1)
    if not rows:
        log.info("%s: none", title)
        return
    footer = f"\n({df.count()} rows in all)" if len(rows) > MAX_LOGGED_ROWS else ""
    log.log(
        level,
        "%s\n%s%s",
        title,
        _format_table([df.columns, *rows[:MAX_LOGGED_ROWS]]),
        footer,
    )


def _format_table(rows: Sequence[Sequence[object]]) -> str:
    string_rows = [[str(cell) for cell in row] for row in rows]
    widths = [max(map(len, cells)) for cells in zip(*string_rows)]
    return "\n".join(
        "  ".join(map(str.ljust, row, widths)).rstrip() for row in string_rows
    )
