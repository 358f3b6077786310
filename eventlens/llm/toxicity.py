"""Toxicity scores by weak supervision.

Voters are simple: lexicon voters look for words that begin with one string, from
whole insults to stems that a language builds them on; pattern voters look for
ways of writing, such as shouting or letters hidden behind symbols. The lexicon is
mined from a bounded sample of labelled documents. A generative label model
estimates from the sample how often each voter fires on toxic and on clean
documents and which voters fire together, and counts those that repeat each other
for less. Its posterior, which follows from the votes alone, is the label that a
linear classifier learns for each sampled document. The classifier scores every
document in full.

Documents of the held-out fold never lend a label, and a score depends on the
text alone. Null and empty texts, in which no voter fires, get the score of
silence. Repeated rows get equal scores; of different texts under one id, the
first in byte order may lend the label. Very long texts are read whole. Without
any toxic label there is no voter and every score is zero. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed, expand_texts, map_texts, table
from eventlens.llm.words import ALNUM, find_words

FOLDS, HELD_OUT = 3, 1
SAMPLE = 20_000  # labelled documents to learn from, at most
STEM_BYTES = range(3, 13)  # lengths of the beginnings that may become voters
STEM_BLOCK_BYTES = 1 << 20  # text whose stems are counted together: a hundred times its size
MIN_DOCUMENTS = 3  # toxic ones that a voter must fire on
MAX_CHANCE_VOTERS = 10  # one voter in so many runs may owe its place to chance
THRESHOLD = 0.7
# Ways of writing that may go with abuse; the label model finds out how far each does.
PATTERNS = {
    "shouting": r"\b\p{Lu}{3,}(?:\s+\p{Lu}{3,}){2}\b",
    "hidden letters": r"\p{L}[*#$@]{2,}",
    "digits as letters": r"\b\p{L}+[013457]+\p{L}+\b",
    "insistence": r"[!?]{3,}",
}


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that lends no labels."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def sample_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of a bounded random choice of labelled documents outside the
    held-out fold."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(
        F.xxhash64("doc_id", F.lit("sample"))).limit(SAMPLE)
    return checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(
        "doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"))


def _words(texts: pa.Array) -> list[set[bytes]]:
    """Different words of each text, A-Z in lower case."""
    words = find_words(texts, ALNUM, lower=True)
    data, start, end = words.data.tobytes(), words.start.tolist(), words.end.tolist()
    return [set(map(data.__getitem__, map(slice, start[a:b], end[a:b])))
            for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist())]


def count_stems(batch: pa.RecordBatch) -> list:
    """For each beginning of a word, how many toxic and clean documents have it."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for toxic, words in zip(batch.column(0).to_pylist(), _words(batch.column(1)), strict=True):
        counts[toxic == 1].update({w[:n] for w in words for n in STEM_BYTES if len(w) >= n})
    stems = list(counts[0] | counts[1])
    return [stems, [counts[1][s] for s in stems], [counts[0][s] for s in stems]]


def mine_voters(sample: DataFrame) -> list[bytes]:
    """Stems that stand in more toxic documents than chance explains.

    A stem's surprise is the log-likelihood ratio of its own toxic share against
    that of all documents. It must exceed the logarithm of how many stems are
    tried, so that noise yields hardly a voter however many there are. Of stems
    that begin alike, one stays: the most surprising, then the longest.
    """
    total, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return []
    stems = checkpointed(expand_texts(
        sample, {"toxic": F.col("toxic")}, F.col("text"), "stem binary, toxic bigint, clean bigint",
        count_stems, block=STEM_BLOCK_BYTES)
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= MIN_DOCUMENTS))
    both = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / both * total / toxic) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both * total / (total - toxic))
    ).otherwise(0)
    best = stems.where((F.col("toxic") * total > both * toxic) & (
        surprise > F.log(F.lit(MAX_CHANCE_VOTERS * stems.count() + 1)))).orderBy(
        surprise.desc(), F.length("stem").desc(), "stem")
    chosen: list[bytes] = []
    whole: set[bytes] = set()
    taken: set[bytes] = set()  # the chosen stems and all their beginnings
    for stem, *_ in best.collect():
        stem = bytes(stem)
        if stem in taken or any(stem[:n] in whole for n in STEM_BYTES if n < len(stem)):
            continue
        chosen.append(stem)
        whole.add(stem)
        taken.update(stem[:n] for n in range(1, len(stem) + 1))
    return chosen


@dataclass
class Voters:
    """The lexicon's stems; the patterns are numbered after them."""

    stems: list[bytes]
    number: dict[bytes, int] = field(init=False)
    lengths: list[int] = field(init=False)

    def __post_init__(self):
        self.number = {s: i for i, s in enumerate(self.stems)}
        self.lengths = sorted({len(s) for s in self.stems})

    def fired(self, texts: pa.Array) -> list[list[int]]:
        """The voters that fire on each text."""
        # A table of the stems' first three bytes passes most words by.
        words = find_words(texts, ALNUM, lower=True)
        heads = np.zeros(1 << 24, bool)
        heads[[s[0] << 16 | s[1] << 8 | s[2] for s in self.stems]] = True
        long = np.flatnonzero(words.end - words.start >= STEM_BYTES[0])
        a, b, c = (words.data[words.start[long] + i].astype(np.int32) for i in range(3))
        hits = long[heads[a << 16 | b << 8 | c]]
        owner = np.searchsorted(words.bounds, hits, side="right") - 1
        found: list[set[int]] = [set() for _ in range(len(texts))]
        data = words.data.tobytes()
        for text, start, end in zip(owner.tolist(), words.start[hits].tolist(),
                                    words.end[hits].tolist(), strict=True):
            word = data[start:min(end, start + STEM_BYTES[-1])]
            found[text].update(self.number[word[:n]] for n in self.lengths if word[:n] in self.number)
        for i, pattern in enumerate(PATTERNS.values(), len(self.stems)):
            for text in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
                found[text].add(i)
        return [sorted(f) for f in found]


def telling_voters(fired: list[list[int]], toxic: np.ndarray, stems: int) -> list[int]:
    """Stems, best first, that fire on some toxic documents where at most two better
    ones do. Words that only copies of a toxic document share fall out."""
    where: list[list[int]] = [[] for _ in range(stems)]
    for document in np.flatnonzero(toxic == 1).tolist():
        for voter in fired[document]:
            if voter < stems:
                where[voter].append(document)
    chosen, better = [], np.zeros(len(fired), int)
    for voter, documents in enumerate(where):
        if np.count_nonzero(better[documents] <= 2) >= MIN_DOCUMENTS:
            chosen.append(voter)
            better[documents] += 1
    return chosen


def votes_matrix(fired: list[list[int]], stems: int) -> np.ndarray:
    """One row for each document; one column for each voter, and a last one for
    documents in which no stem stands."""
    votes = np.zeros((len(fired), stems + len(PATTERNS) + 1))
    for i, f in enumerate(fired):
        votes[i, f] = 1
    votes[:, -1] = ~votes[:, :stems].any(axis=1)
    return votes


def label_posteriors(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Chance that each document is toxic, given the votes alone.

    The labels serve to estimate how often each voter fires in either class. A
    voter that fires adds the logarithm of its rates' ratio, divided by how many
    voters it moves with: one plus its correlations within the classes with the
    others that fire there. What dependence is left would still make the sum too sure
    of itself, so two numbers, a scale and a shift, level it with the labels.
    """
    classes = np.stack([1 - toxic, toxic])
    total = classes.sum(axis=1, keepdims=True)
    rates = (classes @ votes + 0.1) / (total + 1)
    within = votes - classes.T @ rates  # what the class leaves unexplained
    within -= within.mean(axis=0)
    spread = np.sqrt((within ** 2).mean(axis=0)) + 1e-9
    related = np.clip(within.T @ within / len(votes) / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(related, 1)
    alike = np.maximum(votes @ related, 1)
    evidence = (votes / alike * np.log(rates[1] / rates[0])).sum(axis=1)
    scale, shift = fit_linear(evidence[:, None], toxic)
    return 1 / (1 + np.exp(-scale * evidence - shift))


def fit_linear(columns: np.ndarray, target: np.ndarray, penalty: float = 1e-3,
               rounds: int = 25) -> np.ndarray:
    """Logistic regression weights by Newton's method; the last one is the bias."""
    x = np.hstack([columns, np.ones((len(columns), 1))])
    keep = np.full(x.shape[1], penalty * len(x) ** 0.5)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep + 1e-6),
                               x.T @ (target - p) - keep * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class Classifier:
    voters: Voters
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        silence, bias = self.weights[-2:]
        stems = len(self.voters.stems)
        odds = [bias + self.weights[f].sum() + (0 if f and f[0] < stems else silence)
                for f in self.voters.fired(texts)]
        return 1 / (1 + np.exp(-np.array(odds)))


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """A classifier from the bounded sample; None without a voter."""
    sample = sample_documents(docs, labels)
    stems = mine_voters(sample)
    if not stems:
        return None
    voters = Voters(stems)
    rows = map_texts(sample, F.col("text"), {"toxic": F.col("toxic").cast("double")},
                     "fired array<int>", lambda texts: [voters.fired(texts)]).collect()
    toxic, fired = np.array([t for t, _ in rows]), [f for _, f in rows]
    chosen = telling_voters(fired, toxic, len(stems))
    if not chosen:
        return None
    number = {old: new for new, old in enumerate([*chosen, *range(len(stems), len(stems) + len(PATTERNS))])}
    votes = votes_matrix([[number[v] for v in f if v in number] for f in fired], len(chosen))
    return Classifier(Voters([stems[i] for i in chosen]), fit_linear(votes, label_posteriors(votes, toxic)))


def score_documents(docs: DataFrame, classifier: Classifier | None, keep: dict[str, Column],
                    text: str = "text") -> DataFrame:
    """``keep`` columns and the score of every text."""
    if classifier is None:
        return docs.select(*[c.alias(k) for k, c in keep.items()], F.lit(0.0).alias("score"))
    return map_texts(docs, F.col(text), keep, "score double",
                     lambda texts: [classifier.scores(texts)])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    classifier = train(docs, table(spark, data_dir, "labels"))
    return score_documents(docs, classifier, {"doc_id": F.col("doc_id")}).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted toxic, with all their columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return score_documents(docs, train(docs, labels), {"document": whole}).where(
        F.col("score") < THRESHOLD).select("document.*")
