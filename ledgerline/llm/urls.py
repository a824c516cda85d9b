"""URL filter: hand-kept rules first, and logistic regression for the rest.

The regression reads hashed character sequences of host and path. It is fitted on a small table of
labelled URLs; the weights then stand as one constant array in the query, and every URL is scored
by DataFrame functions.
"""

from __future__ import annotations

import json
import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
GRAMS = (3, 4, 5)


class Rule(NamedTuple):
    """allow or block a host with all its subdomains, where the path starts as given."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(host: Column, path: Column) -> Column:
    """Buckets of the character sequences of host and path, digits taken as 0."""
    text = F.concat(F.lit("^"), F.regexp_replace(F.concat(host, path), "[0-9]", "0"), F.lit("$"))

    def of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))

    return F.concat(*map(of, GRAMS))


def fit_url_weights(labelled: DataFrame, most_rows: int = 4_000, rounds: int = 3_000) -> np.ndarray:
    """Fit on labelled URLs (url, blocked: 0 or 1); the last weight is the bias.

    The table is small by design: more than `most_rows` rows are an error, not a sample.
    """
    rows = labelled.where("url is not null and blocked in (0, 1)").select(_grams(host_of(F.col("url")), path_of(F.col("url"))), "blocked").take(most_rows + 1)
    if len(rows) > most_rows:
        raise ValueError(f"The labelled URL table has more than {most_rows} rows")
    x = np.zeros((len(rows), BUCKETS + 1))
    for i, (grams, _) in enumerate(rows):
        x[i] = np.append(np.bincount(grams, minlength=BUCKETS) / len(grams), 0.1)
    y = np.array([blocked for _, blocked in rows], float)
    # The weights are sums of the rows, so it is enough to follow each row's share in them.
    shares, alike = np.zeros(len(y)), x @ x.T
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-alike @ shares)) - y
        shares -= 50 * (error / len(y) + 1e-5 * shares)
    weights = x.T @ shares
    weights[-1] *= 0.1
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge the url of every page.

    One row per page: page_id, host, path, rule (the longest rule that fits, as host and path; null
    if none), score (the regression's chance that the page is to be blocked, 0 to 1) and verdict,
    allow or block: the rule's, or else block for scores of 0.5 or more.

    A null url, or one without `://`, has an empty host and path, which fit no rule; the regression
    judges it. Repeated rows are judged one by one, other columns ignored.
    """
    *weights, bias = fit_url_weights(labelled).tolist()
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    host, path, rule = F.col("host"), F.col("path"), F.col("rule")
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for given in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == given.host) | host.endswith("." + given.host)) & path.startswith(given.path)
        found = F.when(fits, given.host + given.path).otherwise(found)
        verdict = F.when(fits, given.verdict).otherwise(verdict)
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    pages = pages.select("*", found.alias("rule"), verdict.alias("ruled"), _grams(host, path).alias("grams"))
    total = F.aggregate("grams", F.lit(0.0), lambda total, gram: total + F.get(table, gram))
    pages = pages.withColumn("score", 1 / (1 + F.exp(-(total / F.size("grams") + bias))))
    judged = F.coalesce("ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return pages.select("page_id", "host", "path", rule, "score", judged.alias("verdict"))
