"""Allow or block urls: rules first, else a classifier on the url's characters.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled urls.  Hosts and paths have n-grams of
their own, so a word counts in the place where it was seen.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.labelled_urls import ALLOWED, BLOCKED
from pitchlake.llm.ngram_model import fit_logistic, gram_buckets

SIZES, BITS = (3, 4, 5), 16
NUMBERS = re.compile("[0-9]+")
#: (verdict, host, path): a rule holds for its host and all subdomains, below its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """struct(verdict, rule) of the longest rule that fits, or NULL."""
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
        for v, h, p in longest
    ]
    return F.coalesce(*fits, F.lit(None))


def _buckets(host: str, path: str) -> np.ndarray:
    """The url's n-grams; all numbers in a path look alike, as page numbers say nothing.

    A hyphen in the host counts as a dot, so a word looks the same wherever it stands."""
    grams = [g + np.uint32(k << BITS) for k, part in enumerate((f".{host.replace('-', '.')}.", NUMBERS.sub("0", path))) for g in gram_buckets(part.lower().encode(), SIZES, BITS)]
    return np.unique(np.concatenate([*grams, np.empty(0, np.uint32)]))


class UrlClassifier:
    def __init__(self, allowed: list[str], blocked: list[str], penalty: float = 1e-4):
        cut = [url.partition("/") for url in (*allowed, *blocked)]
        # every host counts with its path and without, so that few paths cannot outweigh it
        rows = [_buckets(host, p) for host, slash, path in cut for p in (slash + path, "")]
        known = np.unique(np.concatenate(rows))
        labels = np.repeat([0.0, 1.0], [2 * len(allowed), 2 * len(blocked)])
        weights, self.intercept = fit_logistic([np.searchsorted(known, r) for r in rows], labels, np.ones(known.size), np.ones(labels.size), penalty)
        self.weights = np.zeros(2 << BITS)
        self.weights[known] = weights

    def score(self, host: str, path: str) -> float:
        """How likely the url should be blocked."""
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[_buckets(host, path)].sum(), -30, 30))))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple = RULES, allowed: list[str] = ALLOWED, blocked: list[str] = BLOCKED, threshold: float = 0.8) -> DataFrame:
    """``pages`` with host, path, rule (the one that decided, else NULL), block_score and verdict.

    Columns that already have these names are replaced.  A NULL url, or one without
    ``://``, has an empty host and path and is judged by the classifier."""
    model = UrlClassifier(allowed, blocked)
    sent = pages.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per bucket

    @F.pandas_udf("double")
    def block_score(host, path):
        return host.combine(path, sent.value.score).astype(float)

    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "block_score", "verdict")]
    url = F.col(url_col)
    judged = pages.select(*rest, host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("_fit"), block_score("host", "path").alias("block_score"))
    verdict = F.coalesce(F.col("_fit.verdict"), F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))
    return judged.select(*rest, "host", "path", F.col("_fit.rule").alias("rule"), "block_score", verdict.alias("verdict"))
