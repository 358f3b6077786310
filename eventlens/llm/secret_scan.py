"""Credentials in documents, with weak parts reported only in company.

Three kinds are certain by their form alone: an assignment to a secret's name,
an access key id, and a long hexadecimal string. Others mean little alone: a
random-looking string, an account name, an address. They are gathered as parts
with their places and joined within a scope of some hundred characters: a weak
secret is reported when an identifier or endpoint is near, a weak identifier or
endpoint when a secret is near. Parts that overlap don't vouch for each other.

Places count characters from 0, ends exclusive. Null and empty texts have no
spans; repeated rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed, numbered, table

SCOPE = 300  # characters between the starts of linked parts

SECRET, IDENTIFIER, ENDPOINT = "secret", "identifier", "endpoint"

# Kind, pattern, group that must have a least length, that length, part played.
CERTAIN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6, SECRET),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, IDENTIFIER),
    ("hex", r"[0-9a-f]{24,}", 0, 24, SECRET),
]
URL = r"""\b[a-z][a-z0-9+]{1,9}://[^\s"'<>]+"""
WEAK = [
    # A whole URL is passed over first, since its path often looks like a secret.
    ("weak_secret", URL + r"|((?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
                          r"[A-Za-z0-9+/]{32,})", 1, 32, SECRET),
    ("weak_identifier", r"""(?i)\b(?:user|username|login|account|client_id)\b["']?\x20*[:=]"""
                        r"""\x20*["']?([\w.@-]+)""", 1, 3, IDENTIFIER),
    ("endpoint", URL, 0, 8, ENDPOINT),
]
KINDS = CERTAIN + WEAK


def _places(text: Column, pattern: str, found: Column, group: Column, least: int) -> Column:
    """Start and end of every match whose group is long enough: a running sum
    over the text between matches and the matches themselves."""
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"),
                         found.alias("match"), group.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            F.length(part["value"]) >= least, F.concat(state["spans"], span)).otherwise(
            state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    ).otherwise(none)


def find_parts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Places of every kind in every document, one array column for each."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = own.select("*", *[
        F.regexp_extract_all("text", F.lit(pattern), F.lit(g)).alias(f"{kind}_{g}")
        for kind, pattern, group, _, _ in KINDS for g in sorted({0, group})])
    return found.select("doc_id", *[
        _places(F.col("text"), pattern, F.col(f"{kind}_0"), F.col(f"{kind}_{group}"), least).alias(kind)
        for kind, pattern, group, least, _ in KINDS])


def _marked(kinds: list[tuple]) -> Column:
    """Spans of some kinds as one array, ordered by start, then kind as listed."""
    names = [kind[0] for kind in KINDS]

    def tagged(name: str) -> Column:
        number = F.lit(names.index(name)).alias("kind")
        return F.transform(name, lambda s: F.struct(
            s["start"].alias("start"), number, s["end"].alias("end")))

    return F.concat(*[tagged(kind[0]) for kind in kinds])


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def link_weak_parts(parts: DataFrame) -> DataFrame:
    """Weak parts with a complement in their scope, as one array for each
    ``row``. Both sides meet in cells as long as the scope, so a long document
    is never paired with itself as a whole."""
    roles = F.array(*[F.lit(kind[4]) for kind in KINDS])
    every = parts.where(F.size(F.concat(*[F.col(kind[0]) for kind in WEAK])) > 0).select(
        "row", F.inline(_marked(KINDS))).withColumn("role", F.get(roles, F.col("kind")))
    cell = F.floor(F.col("start") / SCOPE)
    weak = every.where(F.col("kind") >= len(CERTAIN)).withColumn(
        "cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    others = every.select(F.col("row").alias("other_row"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"),
                          (F.col("role") == SECRET).alias("other_secret"), cell.alias("other_cell"))
    near = weak.join(others, (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell"))
                     & (F.abs(F.col("start") - F.col("other_start")) <= SCOPE)
                     & ((F.col("end") <= F.col("other_start")) | (F.col("other_end") <= F.col("start")))
                     & (F.col("other_secret") != (F.col("role") == SECRET)), "left_semi")
    return near.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))


def scan_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Counts and places of certain credentials, and all reported spans."""
    parts = checkpointed(numbered(find_parts(docs, text, doc_id), "row"))
    certain = _marked(CERTAIN)
    return parts.join(link_weak_parts(parts), "row", "left").select(
        "doc_id", *[F.size(kind[0]).cast("long").alias(f"n_{kind[0]}") for kind in CERTAIN],
        F.sha2(_written(certain), 256).alias("base_sha256"),
        _written(F.concat(certain, F.coalesce(F.col("linked"), F.array().cast(
            "array<struct<start:int,kind:int,end:int>>")))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document."""
    return scan_secrets(table(spark, data_dir, "documents"))
