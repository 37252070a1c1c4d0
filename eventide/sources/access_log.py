"""Web-server access lines to typed requests.

A line is split at single spaces into tokens numbered from 0:
``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``. Tokens 2, 4 and any after 6
are ignored; the time is read as UTC. Lines that do not fit are quarantined
with their raw text instead of failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import parse_utc

LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


class ParsedLog(NamedTuple):
    requests: DataFrame
    quarantine: DataFrame


def parse_access_lines(lines: DataFrame) -> ParsedLog:
    """Split ``(seq, line)`` rows into typed requests and a quarantine of malformed lines."""
    tokens = F.split(F.col("line"), " ", -1)
    stamp = tokens.getItem(3)
    parsed_time = F.when(stamp.rlike(LOG_TIME_SHAPE), parse_utc(stamp, LOG_TIME_PATTERN))
    staged = lines.select(
        "seq", "line", tokens.alias("_tok"), parsed_time.alias("event_time")
    ).withColumn("_ok", (F.size("_tok") >= 7) & F.col("event_time").isNotNull())
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    requests = staged.filter(ok).select(
        "seq",
        F.col("_tok").getItem(0).alias("ip"),
        F.col("_tok").getItem(1).alias("log_user"),
        "event_time",
        F.col("_tok").getItem(5).alias("method"),
        F.col("_tok").getItem(6).alias("url"),
    )
    quarantine = staged.filter(~ok).select("seq", "line")
    return ParsedLog(requests, quarantine)
