"""Web-log jobs: parsing with quarantine, and URL rankings per sliding window."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import ranking_tasks, sliding_counts, tumbling_aggregate, window_bounds
from eventide.sources.access_log import ParsedLog, parse_access_lines
from eventide.sources.tables import read_table


def parse_access_log_outputs(spark: SparkSession, base_dir: str) -> ParsedLog:
    return parse_access_lines(read_table(spark, base_dir, "access_log"))


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests from the well-formed access lines."""
    return parse_access_log_outputs(spark, base_dir).requests


def parse_access_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed access lines with their ``seq`` and raw text."""
    return parse_access_log_outputs(spark, base_dir).quarantine


def url_ranking(requests: DataFrame, size: int = 600, slide: int = 5, n: int | None = None) -> DataFrame:
    """Rank urls by hits in each sliding window, ties to the smaller url; ``n=None`` keeps all."""
    timed = requests.select("url", F.unix_seconds("event_time").alias("_t"))
    # A task has all urls of a window, so the ranking needs no further shuffle.
    counts = sliding_counts(timed, ["url"], "_t", size, slide, [], ranking_tasks(requests.count(), size, slide))
    ranked = top_n(counts, ["_stretch", "_w"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select(*window_bounds(F.col("_w"), size), "rank", "url", "cnt")


def hot_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """All urls ranked by hits in every 10-minute window sliding by 5 seconds."""
    return url_ranking(parse_access_log(spark, base_dir))


def web_traffic_hourly(spark: SparkSession, base_dir: str, size: int = 3600) -> DataFrame:
    """Requests, errors and bytes sent per UTC hour and path (the url up to its first ``?``).

    A request's answer is the first one delivered. The error rate is that of
    the requests answered with a status.
    """
    requests = parse_access_log(spark, base_dir).select("seq", F.unix_seconds("event_time").alias("t"), F.substring_index("url", "?", 1).alias("path"))
    answers = read_table(spark, base_dir, "response_log").groupBy(F.col("request_seq").alias("seq")).agg(F.min_by(F.struct("status", "bytes"), "seq").alias("a"))
    hours = tumbling_aggregate(requests.join(answers, "seq", "left"), ["path"], "t", size, {
        "requests": F.count(F.lit(1)),
        "answered": F.count("a.status"),
        "client_errors": F.count_if(F.col("a.status").between(400, 499)),
        "server_errors": F.count_if(F.col("a.status").between(500, 599)),
        "bytes": F.coalesce(F.sum("a.bytes"), F.lit(0)),
    })
    rate = F.when(F.col("answered") > 0, (F.col("client_errors") + F.col("server_errors")) / F.col("answered"))
    return hours.select("window_start", "window_end", "path", "requests", "answered", "client_errors", "server_errors", rate.alias("error_rate"), "bytes")


class UrlParameters:
    """Table function: a row for each parameter after the first ``?`` of a url, as it is written there."""

    def eval(self, url: str) -> Iterator[tuple[int, str, str]]:
        _, mark, query = (url or "").partition("?")
        for position, parameter in enumerate(query.split("&") if mark else []):
            name, _, value = parameter.partition("=")
            yield position, name, value


def register_url_parameters(spark: SparkSession, name: str = "url_parameters") -> None:
    """Let SQL text of this session call ``url_parameters(url)`` as a table, with ``position``, ``name`` and ``value``."""
    spark.udtf.register(name, F.udtf(UrlParameters, returnType="position int, name string, value string"))


# Pages other than the search page are left out before any url is split.
SEARCHES_PER_DAY = """
WITH searches AS (
  SELECT seq, event_time, log_user, min_by(value, position) AS term
  FROM (SELECT * FROM {requests} WHERE startswith(url, '/search?')), LATERAL url_parameters(url)
  WHERE name = 'q' AND value <> ''
  GROUP BY seq, event_time, log_user
)
SELECT date_from_unix_date(CAST(floor(unix_seconds(event_time) / 86400) AS INT)) AS day, term,
       count(*) AS searches, count(DISTINCT nullif(log_user, '-')) AS users
FROM searches GROUP BY ALL
"""


def search_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches and distinct known users per UTC day and search term, a term being the first ``q`` of a search page's url."""
    register_url_parameters(spark)
    return spark.sql(SEARCHES_PER_DAY, requests=parse_access_log(spark, base_dir))
