"""Allow and block rules for URLs, applied by one sorted sweep.

A rule names a host and a path prefix and also fits all subdomains. Written with
its labels reversed, a host is a prefix of its subdomains, so that in sorted order
the hosts a rule fits form an interval, and such intervals nest or lie apart. URLs
and rules are cut into ranges of that order; each task walks its range once and
keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
_SAMPLE_PER_RANGE = 20
_PAST_ANY_TEXT = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def sort_key(host: Column) -> Column:
    """``blog.example.org`` as ``org.example.blog.``: a prefix of its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenHost(NamedTuple):
    """A host on the stack with its rules by path, and the lengths of these paths."""

    key: str
    rules: dict[str, tuple[str, str]]
    lengths: list[int]

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((found for length in self.lengths if length <= len(path)
                     and (found := self.rules.get(path[:length]))), None)


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by range and key; rules come before the URLs they fit."""
    current, open_hosts = None, []
    for batch in batches:
        verdicts = []
        for at, key, path, rules in zip(batch["range"], batch["key"], batch["path"], batch["rules"]):
            if at != current:
                current, open_hosts = at, []
            while open_hosts and not key.startswith(open_hosts[-1].key):
                open_hosts.pop()
            if rules is not None:
                by_path = {rule["path"]: (rule["rule"], rule["verdict"]) for rule in rules}
                open_hosts.append(OpenHost(key, by_path, sorted({*map(len, by_path)}, reverse=True)))
            fitting = [] if rules is not None else [
                found for host in open_hosts if (found := host.longest(path))]
            verdicts.append(max(fitting, key=lambda found: len(found[0]),
                                default=(None, DEFAULT_VERDICT)))
        pages = batch["rules"].isna()
        judged = batch[["page_id", "host", "path"]].assign(
            rule=[rule for rule, _ in verdicts], verdict=[verdict for _, verdict in verdicts])
        yield judged[pages]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that fits each page's URL, and its verdict.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. Of several
    fitting rules the one with the longest text wins, of equal rules a block. URLs
    that no rule fits are allowed. A null URL, or one without ``://``, has an empty
    host and path. One row per input row, repeated rows included; columns other
    than ``page_id`` and ``url`` are ignored.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The digest parts pages that share a host, so that no host has to fit one range.
    spread = F.hex(F.xxhash64("page_id", "url"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"), spread.alias("spread"))
    urls = urls.select("page_id", "host", "path",
                       F.concat(sort_key(F.col("host")), F.lit("/"), "spread").alias("key"),
                       "spread")
    # Drawn by another digest than the one that orders the pages of a host.
    sample = sorted(row["key"] for row in urls.orderBy(F.xxhash64("spread")).select("key")
                    .limit(_SAMPLE_PER_RANGE * ranges).collect())
    bounds = sample[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, key) for key in keys], dtype="int32")

    hosts = (rules.select(sort_key(F.col("host")).alias("key"), "path", "verdict",
                          F.concat("host", "path").alias("rule"))
             .groupBy("key", "path", "rule").agg(F.max("verdict").alias("verdict"))
             .groupBy("key").agg(F.collect_list(F.struct("path", "rule", "verdict")).alias("rules")))
    # A rule goes to every range that its interval touches.
    reach = F.sequence(range_of("key"), range_of(F.concat("key", F.lit(_PAST_ANY_TEXT))))
    rule_rows = hosts.select(F.explode(reach).alias("range"), "key", "rules")
    url_rows = urls.select(range_of("key").alias("range"), "key", "page_id", "host", "path")
    return (url_rows.unionByName(rule_rows, allowMissingColumns=True)
            .repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("range", "key")
            .mapInPandas(sweep, f"page_id {dict(pages.dtypes)['page_id']}, host string, "
                                "path string, rule string, verdict string"))
