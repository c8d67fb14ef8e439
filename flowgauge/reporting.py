"""Logging helpers for job results.

Results are logged to the ``flowgauge`` logger at INFO level. They are printed to stdout unless the
application has configured its own logging.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_REPORTED_ROWS = 20

log = logging.getLogger("flowgauge")


class _FallbackConsoleHandler(logging.Handler):
    def emit(self, record: logging.LogRecord) -> None:
        if len(log.handlers) == 1 and not logging.getLogger().handlers:
            print(self.format(record), flush=True)


log.addHandler(_FallbackConsoleHandler())
if log.level == logging.NOTSET:
    log.setLevel(logging.INFO)


def log_values(values: Mapping[str, object], prefix: str = "") -> None:
    """Log ``name=value`` pairs on a single line."""
    log.info(
        "%s%s", prefix, ", ".join(f"{name}={value}" for name, value in values.items())
    )


def log_rows(df: DataFrame, prefix: str = "") -> int:
    """Log up to ``MAX_REPORTED_ROWS`` rows, one per line, and return the number logged.

    Output is capped because a catch-up batch can be arbitrarily large. The tables store every row.
    """
    limited_df = df.limit(MAX_REPORTED_ROWS + 1)
    rows = limited_df.select(
        *(col(name).cast("string") for name in df.columns)
    ).collect()
    for row in rows[:MAX_REPORTED_ROWS]:
        log_values(row.asDict(), prefix)
    if len(rows) > MAX_REPORTED_ROWS:
        log.info("... and more")
    return min(len(rows), MAX_REPORTED_ROWS)
