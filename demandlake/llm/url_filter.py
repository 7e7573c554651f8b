"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features only (lengths, depths, digit share, entropy,
parameter counts, hyphens and how often the host's suffix was blocked in
training) and are trained on labelled URLs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_URLS = 20_000
TREES, DEPTH, RATE, BINS, LEAST = 40, 3, 0.2, 32, 20


def split_url(url: str | None) -> tuple[str, str]:
    """Host (``A-Z`` lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host, rest = rest[:min(ends, default=len(rest))], rest[min(ends, default=len(rest)):]
    path = rest[:min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))]
    return host.translate(_LOWER), path


_LOWER = {c: c + 32 for c in range(65, 91)}


class Rules:
    """``(verdict, "host/path")`` rules, found by host suffix; the longest fit wins."""

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self.by_host: dict[str, list[tuple[str, str, str]]] = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host[host].append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        best = None
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best


def lexical(url: str | None, host: str, path: str) -> list[float]:
    """Features of a whole URL that need no training."""
    url = url or ""
    n = max(1, len(url))
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    query = url.partition("#")[0].partition("?")[2]
    parts = host.split(".")
    return [len(url), len(host), len(parts), len(path), path.count("/"), sum(map(str.isdigit, url)) / n, entropy,
            query.count("=") or bool(query), host.count("-"), sum(map(str.isdigit, host)), max(map(len, parts))]


def _suffixes(host: str) -> tuple[str, str]:
    labels = host.split(".")
    return labels[-1], ".".join(labels[-2:])


@dataclass
class BoostedTrees:
    """Binary classifier: depth-limited regression trees on the logistic loss."""

    edges: list[np.ndarray] = field(default_factory=list)
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    base: float = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = math.log(share / (1 - share))
        if not len(y) or y.min() == y.max():
            return self
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:])) for c in x.T]
        bins, score = self._binned(x), np.full(len(y), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(bins, y - p, p * (1 - p))
            self.trees.append(tree)
            score += self._leaf(bins, tree)
        return self

    def _grow(self, bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**DEPTH - 1
        feature, cut, value = np.zeros(inner, int), np.full(inner, BINS + 1), np.zeros(inner + 2**DEPTH)
        node = np.zeros(len(bins), dtype=int)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            for k in range(bins.shape[1] if len(rows) >= 2 * LEAST else 0):
                b = bins[rows, k]
                g, h, n = (np.cumsum(np.bincount(b, w, BINS + 1)) for w in (gradient[rows], weight[rows], None))
                gain = g**2 / (h + 1) + (g[-1] - g)**2 / (h[-1] - h + 1) - g[-1]**2 / (h[-1] + 1)
                gain[(n < LEAST) | (n[-1] - n < LEAST)] = 0
                if gain.max() > best:
                    best, feature[at], cut[at] = gain.max(), k, int(gain.argmax())
            node[rows] = 2 * at + 1 + (bins[rows, feature[at]] > cut[at])
        for leaf in range(inner, len(value)):
            rows = node == leaf
            value[leaf] = RATE * gradient[rows].sum() / (weight[rows].sum() + 1)
        return feature, cut, value

    @staticmethod
    def _leaf(bins: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        feature, cut, value = tree
        node, rows = np.zeros(len(bins), dtype=int), np.arange(len(bins))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
        return value[node]

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        if self.trees:
            bins = self._binned(x)
            for tree in self.trees:
                score += self._leaf(bins, tree)
        return 1 / (1 + np.exp(-score))


@dataclass
class UrlModel:
    trees: BoostedTrees
    suffix_rate: dict[str, float]
    mean: float

    def blocked(self, urls: Sequence[tuple[str | None, str, str]]) -> np.ndarray:
        """Probability that each ``(url, host, path)`` is to be blocked."""
        return self.trees.probability(self.features([lexical(*u) for u in urls], [u[1] for u in urls]))

    def features(self, known: Sequence[Sequence[float]], hosts: Sequence[str]) -> np.ndarray:
        """Lexical features with how often the suffixes of each host were blocked."""
        return np.array([[*x, *(self.suffix_rate.get(s, self.mean) for s in _suffixes(h))] for x, h in zip(known, hosts)], dtype=float)


def fit(labelled: DataFrame, url: str = "url", blocked: str = "blocked", sample: int = SAMPLE_URLS) -> UrlModel:
    """Train on about ``sample`` labelled URLs, chosen by their hash and read whole.

    Rows with a null URL or label are ignored. Without both labels the model
    returns the share of blocked URLs it saw (one half without any row).
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("int").alias("y")).dropna()
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [split_url(u) for u in batch.url]
            yield pd.DataFrame({"host": [h for h, _ in parts], "x": [lexical(u, *p) for u, p in zip(batch.url, parts)], "y": batch.y})

    # Only features and hosts reach the driver, so the length of a URL doesn't matter.
    got = rows.mapInPandas(work, "host string, x array<double>, y int").orderBy("host", "x", "y").toPandas()
    mean = (got.y.sum() + 1) / (len(got) + 2)
    if got.empty:
        return UrlModel(BoostedTrees(), {}, mean)

    def rates(part: pd.DataFrame) -> dict[str, float]:
        seen: dict[str, list[int]] = defaultdict(list)
        for host, y in zip(part.host, part.y):
            for suffix in set(_suffixes(host)):
                seen[suffix].append(y)
        return {s: (sum(ys) + 10 * mean) / (len(ys) + 10) for s, ys in seen.items()}

    # Each half sees the suffixes of the other, or rare suffixes would give away the labels.
    halves = [got.iloc[::2], got.iloc[1::2]]
    x = [UrlModel(BoostedTrees(), rates(other), mean).features(own.x, own.host) for own, other in zip(halves, halves[::-1]) if len(own)]
    trees = BoostedTrees().fit(np.concatenate(x), pd.concat(halves).y.to_numpy(dtype=float))
    return UrlModel(trees, rates(got), mean)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel | None = None, url: str = "url",
          id: str = "page_id", threshold: float = 0.5) -> DataFrame:
    """``(id, host, path, rule, verdict, blocked)`` for every row.

    ``rule`` is the longest rule that fits, else null and the model decides
    (verdict null without a model). ``blocked`` is the model's probability where
    it decided. Null URLs and URLs without ``://`` have an empty host and path.
    """
    fitted = Rules(rules)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            urls = [u if isinstance(u, str) else None for u in batch.url]
            parts = [split_url(u) for u in urls]
            found = [fitted.find(*p) for p in parts]
            open_ = [i for i, f in enumerate(found) if f is None]
            blocked = np.full(len(urls), np.nan)
            if model and open_:
                blocked[open_] = model.blocked([(urls[i], *parts[i]) for i in open_])
            verdict = [f[1] if f else None if not model else "block" if p >= threshold else "allow" for f, p in zip(found, blocked)]
            yield pd.DataFrame({"id": batch.id, "host": [p[0] for p in parts], "path": [p[1] for p in parts],
                                "rule": [f and f[0] for f in found], "verdict": verdict,
                                "blocked": [None if np.isnan(p) else p for p in blocked]})

    kind = dict(pages.dtypes)[id]
    return pages.select(F.col(id).alias("id"), F.col(url).alias("url")).mapInPandas(
        work, f"id {kind}, host string, path string, rule string, verdict string, blocked double")
