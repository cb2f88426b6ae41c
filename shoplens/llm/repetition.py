"""Periodic runs: passages that repeat the same words over and over.

All runs of a passage are found exactly, whatever their period, in time nearly
proportional to its length:

* Every run holds a Lyndon root: a stretch, one period long, that is smaller than all
  suffixes of itself under one of two opposite orders of the words. Each word starts one
  longest such stretch in either order, so two candidates per word suffice.
* A candidate is extended to both sides in constant time. The suffix tree of the
  passage (built by Ukkonen's algorithm) says how far two places read alike to the
  right: as far as the lowest common ancestor of their leaves is deep. The tree of the
  reversed passage says the same to the left.

Trees are built only for stretches in which every eight words recur nearby. Each run
lies within one such stretch, so ordinary prose costs one pass over hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
# In a run, any so many consecutive words occur again one period away.
_WINDOW = MIN_WORDS // 3


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], int, list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of numbers whose last one occurs nowhere else.

    Returns the edges (node * width + first symbol to child), that width, and per node
    where its edge's symbols start and end, and the suffix a leaf stands for.
    """
    n, width = len(symbols), max(symbols) + 1
    starts, ends, suffixes, links = [0], [0], [-1], [0]
    edges: dict[int, int] = {}
    node = depth = at = waiting = 0
    for place, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                at = place
            key = node * width + symbols[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(place)
                ends.append(n)
                links.append(0)
                suffixes.append(place - waiting + 1)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                length = ends[child] - starts[child]
                if depth >= length:
                    node = child
                    at += length
                    depth -= length
                    continue
                middle = starts[child] + depth
                if symbols[middle] == symbol:
                    depth += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                fork = len(starts)
                edges[key] = fork
                edges[fork * width + symbols[middle]] = child
                edges[fork * width + symbol] = fork + 1
                starts += starts[child], place
                ends += middle, n
                links += 0, 0
                suffixes += -1, place - waiting + 1
                starts[child] = middle
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            waiting -= 1
            if node:
                node = links[node]
            elif depth:
                depth -= 1
                at = place - waiting + 1
    return edges, width, starts, ends, suffixes


class CommonExtensions:
    """How far any two places of a passage read alike to the right, in constant time."""

    def __init__(self, symbols: list[int]):
        edges, width, starts, ends, suffixes = suffix_tree([*symbols, 0])
        keys = np.fromiter(edges, np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))[np.argsort(keys)]
        first = np.searchsorted(np.sort(keys) // width, np.arange(len(starts) + 1)).tolist()
        children = children[::-1].tolist()  # the walk takes the last of a list first
        total = len(children)

        # The Euler tour, kept as the leaves in order and the depth of the lowest node
        # between neighbours.
        order, between, lowest = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            lowest = min(lowest, above)
            if suffixes[node] >= 0:
                order.append(suffixes[node])
                between.append(lowest)
                lowest = len(symbols) + 1
            else:
                depth = above + ends[node] - starts[node]
                stack += [(child, depth) for child in
                          children[total - first[node + 1]:total - first[node]]]
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [np.array(between, np.int32)]
        while 2 ** len(self.minima) <= len(order):
            last, step = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common length from ``left`` and from ``right``, two arrays of different places."""
        one, two = self.rank[left], self.rank[right]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for used in np.unique(level):
            own, table = level == used, self.minima[used]
            out[own] = np.minimum(table[low[own]], table[high[own] - 2 ** int(used) + 1])
        return out


def longest_lyndon(rank: list[int]) -> list[int]:
    """Per place, where the longest Lyndon word that starts there ends."""
    n = len(rank)
    ends = [n] * n
    for place in range(n - 2, -1, -1):
        own, end = rank[place], place + 1
        while end < n and rank[end] > own:
            end = ends[end]
        ends[place] = end
    return ends


def runs_of_passage(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, ordered by start, then period."""
    numbers: dict[bytes, int] = {}
    symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    n = len(symbols)
    right, left = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    rank = right.rank[:n]
    found: dict[tuple[int, int], int] = {}
    for order in (rank, -rank):
        start = np.arange(n)
        period = np.array(longest_lyndon(order.tolist())) - start
        start, period = (part[period * MIN_PERIODS <= n] for part in (start, period))
        before = left.length(n - start, n - start - period)
        length = before + period + right.length(start, start + period)
        own = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        for extent, size in zip(zip((start - before)[own].tolist(), length[own].tolist()),
                                period[own].tolist()):
            # At the end of the passage a multiple of the period may turn up as well.
            found[extent] = min(size, found.get(extent, size))
    return sorted(((*extent, period) for extent, period in found.items()),
                  key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Stretches (start, end) that can hold a run; all runs lie within one of them."""
    windows = len(words) - _WINDOW + 1
    if len(words) < MIN_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for at in range(_WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + windows]
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return []
    # How far away each window occurs again, to either side.
    distance = np.full(windows, len(words))
    gap = order[same + 1] - order[same]
    np.minimum.at(distance, order[same], gap)
    np.minimum.at(distance, order[same + 1], gap)
    recurs = distance < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], recurs, [False]))))
        starts, ends = edges[::2], edges[1::2] + _WINDOW - 1
        limit = np.repeat((ends - starts) // MIN_PERIODS, edges[1::2] - starts)
        limit[np.repeat(ends - starts < MIN_WORDS, edges[1::2] - starts)] = 0
        near = distance[recurs] <= limit
        if near.all():
            return list(zip(starts.tolist(), ends.tolist()))
        recurs[np.flatnonzero(recurs)[~near]] = False


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text, ordered by start, then period."""
    return [(start + first, length, period) for first, last in repetitive_stretches(words)
            for start, length, period in runs_of_passage(words[first:last])]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: its first period stays."""
    if not runs:
        return words
    cover = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]


def repetition(text: Column) -> Column:
    """Struct of ``runs`` (start, length, period in words) and the ``collapsed`` text.

    Words are runs of characters other than ASCII white space; the collapsed text joins
    the kept ones by one space. A null or empty text has no run and collapses to nothing.
    A repetitive passage takes about 500 bytes of memory per word while it is searched.
    """

    @F.pandas_udf("starts array<bigint>, lengths array<bigint>, periods array<bigint>, "
                  "collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()  # bytes: ASCII white space only
            runs = find_runs(words)
            rows.append((*([run[part] for run in runs] for part in range(3)),
                         b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return search.asNondeterministic()(text)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (array of start, length, period) and the ``collapsed`` text per document.

    A run is at least :data:`MIN_WORDS` words and :data:`MIN_PERIODS` periods long and
    cannot be extended. One row per input row, repeated rows included. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    found = docs.select("doc_id", repetition(F.col("text")).alias("found"))
    return found.select("doc_id", F.transform(
        F.arrays_zip("found.starts", "found.lengths", "found.periods"),
        lambda run: F.struct(run["starts"].alias("start"), run["lengths"].alias("length"),
                             run["periods"].alias("period"))).alias("runs"), "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run repeated most often, and digests of the results.

    Of equally often repeated runs the first counts, then the one of shorter period; a
    document without runs has nulls there.
    """
    def compare(one: Column, two: Column) -> Column:
        more = two["length"] * one["period"] - one["length"] * two["period"]
        return F.signum(F.when(more != 0, more).when(one["start"] != two["start"],
                                                     one["start"] - two["start"])
                        .otherwise(one["period"] - two["period"])).cast("int")

    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    ranked = repeated_passages(docs).withColumn("most", F.get(F.array_sort("runs", compare), F.lit(0)))
    return ranked.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length",
        "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
