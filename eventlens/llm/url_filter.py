"""URL rules held in a cascade of Bloom filters.

A rule is a host and a path, like ``example.com/en/``; it fits the host and its
subdomains where the URL's path starts with the rule's, and the longest fitting
rule decides. The rules a URL could meet are its keys: each ending of its host
joined to each leading folder of its path.

:func:`build_cascade` encodes the listed keys in a first filter, the corpus's
keys that pass it wrongly in a second, the listed keys that pass that one in a
third, and so on until no level errs. Over the keys it was built with, the
cascade then answers exactly, and judging a URL needs no join: the filters are
literals in the plan. Their size follows the number of rules, not of URLs.

A null URL or one without ``://`` has an empty host and path and fits no rule;
a URL that fits none is allowed. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed, constant_rows, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules of the sample crawl: action, host, path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

WORD = 64  # bits kept in one number of a filter

#: Bits and hash count of a filter, and its bits as comma-joined 64-bit numbers.
Filter = tuple[int, int, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise(F.lit(""))
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.length(host) + 1)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Keys of rules that could fit: at most ``labels`` host labels and
    ``folders`` slashes, the most that any rule has."""
    hosts = F.transform(F.sequence(F.lit(1), F.least(_count(host, ".") + 1, F.lit(labels))),
                        lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    depth = F.least(_count(path, "/"), F.lit(folders))
    paths = F.when(depth > 0, F.transform(
        F.sequence(F.lit(1), depth),
        lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/"))
    )).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _bit(key: Column, level: int, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(probe)), F.lit(bits))


def make_filter(encoded: DataFrame, count: int, error: float, level: int) -> Filter:
    """A filter of the ``count`` keys in ``encoded`` that passes about
    ``error`` of all others."""
    probes = max(1, math.ceil(-math.log2(error)))
    bits = math.ceil(count * probes / math.log(2)) + WORD
    bit = F.explode(F.array(*[_bit(F.col("key"), level, i, bits) for i in range(probes)]))
    words = dict(encoded.select(bit.alias("bit")).groupBy(
        F.expr(f"bit div {WORD}").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(bit % {WORD} AS int))"))).collect())
    return bits, probes, ",".join(str(words.get(i, 0)) for i in range(bits // WORD + 1))


def _passes(key: Column, made: Filter, level: int) -> Column:
    bits, probes, words = made
    held = F.split(F.lit(words), ",").cast("array<bigint>")  # folded to one literal
    found = F.lit(True)
    for i in range(probes):
        bit = _bit(key, level, i, bits)
        word = F.get(held, F.floor(bit / WORD).cast("int"))
        found = found & (F.getbit(word, (bit % WORD).cast("int")) == 1)
    return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the ``listed`` keys from all others in ``universe``.

    Both hold distinct strings in ``key``. The driver holds some 1.5 bits a
    listed key for each doubling of the universe over the list.
    """
    encoded, others = listed, universe.join(listed, "key", "left_anti")
    count, made = encoded.count(), []
    error = min(0.5, max(1, count) / max(1, universe.count()))
    while count:
        made.append(make_filter(encoded, count, error, len(made)))
        wrong = checkpointed(others.where(_passes(F.col("key"), made[-1], len(made) - 1)))
        encoded, others, count, error = wrong, encoded, wrong.count(), 0.5
    return made


def is_listed(key: Column, cascade: list[Filter]) -> Column:
    """Whether a key of the cascade's universe is listed."""
    found = F.lit(False)
    for level in reversed(range(len(cascade))):
        found = _passes(key, cascade[level], level) & ~found
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               page_id: str = "page_id") -> DataFrame:
    """Host, path, longest fitting rule and verdict of every URL.

    ``rules`` has action (allow or block), host and path, which begins and ends
    with a slash. A rule listed both ways allows.
    """
    rules = rules.select("action", F.translate("host", UPPER, LOWER).alias("host"), "path")
    labels, folders = rules.agg(F.max(_count(F.col("host"), ".") + 1),
                                F.max(_count(F.col("path"), "/"))).first()
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    found = keys(F.col("host"), F.col("path"), labels or 1, folders or 0)
    universe = checkpointed(parts.select(F.explode(found).alias("key")).distinct())
    allowed, blocked = (
        build_cascade(rules.where(F.col("action") == action).select(
            F.concat("host", "path").alias("key")).distinct(), universe)
        for action in ("allow", "block"))
    fitting = F.filter(found, lambda k: is_listed(k, allowed) | is_listed(k, blocked))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("length"), k.alias("rule"))))["rule"]
    judged = parts.withColumn("rule", longest)
    return judged.withColumn("verdict", F.when(
        F.col("rule").isNull() | is_listed(F.col("rule"), allowed), "allow").otherwise("block"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's URL judged by the sample rules."""
    rules = constant_rows(spark, RULES, ["action", "host", "path"])
    return judge_urls(table(spark, data_dir, "pages"), rules)
