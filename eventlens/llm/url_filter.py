"""Which pages to keep by their URL: a few host and path rules, then a list of unwanted URLs of any size.

URLs are compared in a canonical form: without scheme, fragment, default port,
``www.``, trailing slash and tracking parameters, and with the other parameters
sorted. The list becomes a Bloom filter in blocks of eight 64-bit words; a URL
sets or tests one bit in each word of one block. It rules most pages out in
memory. Pages that may be listed are joined with the list, so the filter's
errors never reach the result.

The filter grows with the list up to ``MAX_BLOCKS`` blocks (64 MB), which bounds
what is broadcast. A longer list lets more pages through to the join and changes
nothing else. Skewed joins (one page fetched over and over) are split by
adaptive execution.

Defined results: a null URL, or one without ``://``, has an empty host and path
and is allowed; a listed URL counts once however often it is listed; repeated
pages are judged apart; an empty list blocks nothing.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import whole_row
from eventlens.session import stored

WORDS = 8
BITS_PER_URL = 16
MAX_BLOCKS = 1 << 20
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One text for all spellings of an address; null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"),
                                       F.array_join(F.array_sort(kept), "&")))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) for this host or a parent domain and a start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Six bits for each word say which of its bits the key uses."""
    return F.xxhash64(F.lit(1), key)


def bloom_filter(keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """The blocks of a filter of the distinct ``key`` column: one row of words each."""
    blocks = min(max(keys.count() * BITS_PER_URL // (64 * WORDS), 1), max_blocks)
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftright("bits", 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]
    rows = (keys.select(_block(F.col("key"), blocks).alias("block"), _bits(F.col("key")).alias("bits"))
            .groupBy("block").agg(*[F.bit_or(b).alias(f"word{i}") for i, b in enumerate(bit)]).toArrow())
    out = np.zeros((blocks, WORDS), np.int64)
    out[rows.column("block").to_numpy()] = np.stack([rows.column(f"word{i}").to_numpy() for i in range(WORDS)], axis=1)
    return out.view(np.uint64)


def _may_hold(shared):
    """A vectorised test of (block, bits) against the broadcast filter."""
    @F.pandas_udf("boolean")
    def test(block: pd.Series, bits: pd.Series) -> pd.Series:
        words = shared.value[block.to_numpy()]
        spot = (bits.to_numpy()[:, None] >> (6 * np.arange(WORDS))) & 63
        return pd.Series((words >> spot.astype(np.uint64) & np.uint64(1)).all(axis=1))
    return test


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str], max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``pages`` (any columns with a ``url``) as ``page``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps rules to ``allow`` or ``block``. Pages that fit none are
    blocked if ``listed`` (a ``url`` column) has their URL, else allowed.
    """
    unwanted = stored(listed.select(canonical_url(F.col("url")).alias("key")).where("key IS NOT NULL").distinct(),
                      "listed-urls")
    blocks = bloom_filter(unwanted, max_blocks)
    may_hold = _may_hold(pages.sparkSession.sparkContext.broadcast(blocks))
    url = F.col("page.url")
    read = pages.select(whole_row(pages).alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("key", F.when(F.col("rule").isNull(), canonical_url(url)))
    tested = stored(ruled.withColumn("key", F.when(
        F.col("key").isNotNull() & may_hold(_block(F.col("key"), len(blocks)), _bits(F.col("key"))), F.col("key"))), "judged-urls")

    of_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        of_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(of_rule)
    clear = tested.where("key IS NULL").withColumn("verdict", F.coalesce(of_rule, F.lit("allow")))
    hits = (tested.where("key IS NOT NULL").join(unwanted.withColumn("listed", F.lit(True)), "key", "left")
            .withColumn("verdict", F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))))
    columns = ["page", "host", "path", "rule", "verdict"]
    return clear.select(columns).union(hits.select(columns))
