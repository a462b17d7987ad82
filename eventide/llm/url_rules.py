"""Allow and block rules for urls, matched by a sweep over sorted keys.

A rule names a host and the beginning of a path, and covers the host with all its subdomains. Hosts
are written label by label from the right (``www.example.com`` becomes ``com.example.www.``), so all
hosts that a rule covers lie in one interval of the sorted keys. Urls and rules are cut into the same
ranges of keys, sorted, and swept once per range, while a stack holds the rules whose interval is open.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow

SAMPLED_URLS = 20_000
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from the right, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The rules whose key interval holds the current key: a stack with one level per rule host."""

    def __init__(self) -> None:
        self.levels: list[tuple[str, dict[str, str], list[int]]] = []

    def _leave(self, key: str) -> None:
        while self.levels and not key.startswith(self.levels[-1][0]):
            self.levels.pop()

    def open(self, key: str, path: str, verdict: str) -> None:
        self._leave(key)
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, {}, []))
        _, paths, sizes = self.levels[-1]
        # Of two equal rules with different verdicts, blocking wins.
        paths[path] = BLOCK if BLOCK in (verdict, paths.get(path)) else verdict
        if len(path) not in sizes:
            sizes.append(len(path))
            sizes.sort(reverse=True)

    def longest(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that covers the url, as ``host/path``, and its verdict."""
        self._leave(key)
        best, rule, verdict = -1, None, None
        for host, paths, sizes in self.levels:
            start = next((path[:n] for n in sizes if path[:n] in paths and len(path) >= n), None)
            if start is not None and len(host) - 1 + len(start) > best:
                best, verdict = len(host) - 1 + len(start), paths[start]
                rule = ".".join(reversed(host[:-1].split("."))) + start
        return rule, verdict


def _placed(bounds: Sequence[tuple[str, int]]):
    """Puts each row into the range of its key; a rule goes to every range its interval touches."""
    keys = np.array([b[0] for b in bounds], object)
    order = [(k, s) for k, s in bounds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        for batch in batches:
            key, spread, is_rule = (batch.column(n).to_pylist() for n in ("key", "spread", "is_rule"))
            rows, places = [], []
            for i, k in enumerate(key):
                if is_rule[i]:
                    first, last = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k + "\U0010ffff", "right")
                    places.extend(range(first, last + 1))
                    rows.extend([i] * (last + 1 - first))
                else:
                    places.append(bisect_right(order, (k, spread[i])))
                    rows.append(i)
            out = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), *out.columns], ["place", *batch.schema.names])
    return run


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules, place = OpenRules(), None
    for batch in batches:
        ids, found, verdicts = [], [], []
        columns = (batch.column(n).to_pylist() for n in ("place", "key", "is_rule", "path", "verdict"))
        for i, (at, key, is_rule, path, verdict) in enumerate(zip(*columns)):
            if at != place:
                rules, place = OpenRules(), at
            if is_rule:
                rules.open(key, path, verdict)
            else:
                rule, decided = rules.longest(key, path)
                ids.append(i)
                found.append(rule)
                verdicts.append(decided)
        kept = batch.take(pa.array(ids, pa.int64()))
        yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("host"), kept.column("path"), pa.array(found, pa.string()),
                                          pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule covers a url
    if the url's host is the rule's or one of its subdomains, and the url's path begins with the
    rule's. The longest rule decides; a url that none covers has a null rule and the verdict
    ``otherwise``. A null url, or one without ``://``, has an empty host and path. Rules with a null
    are ignored. Repeated rows each come back; other columns are ignored.

    Ranges are cut at about ``SAMPLED_URLS`` sampled keys. Urls of one host, even equal urls, are
    spread over ranges by a hash of their id; every range gets the rules that are open in it.
    """
    spark = pages.sparkSession
    id_type = pages.schema[id_col].dataType.simpleString()
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.select("id", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("id", "path").alias("spread"),
                       F.lit(False).alias("is_rule"), F.lit(None).cast("string").alias("verdict"))
    given = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.lit(None).cast(id_type).alias("id"), "host", "path", host_key(F.col("host")).alias("key"),
        F.lit(0).cast("long").alias("spread"), F.lit(True).alias("is_rule"), "verdict")
    total = urls.count()
    share = min(1.0, SAMPLED_URLS / max(1, total))
    sample = sorted((r["key"], r["spread"]) for r in urls.where(
        F.pmod(F.xxhash64("id", "path", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).select("key", "spread").collect())
    ranges = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, len(sample) // 8))
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)]
    both = urls.unionByName(given)
    placed = map_arrow(both, _placed(bounds), f"place int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in both.schema)}")
    swept = placed.repartition(ranges, "place").sortWithinPartitions("place", "key", F.desc("is_rule"))
    return map_arrow(swept, _sweep, f"id {id_type}, host string, path string, rule string, verdict string").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
