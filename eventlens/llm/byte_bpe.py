"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file gives the vocabulary: one base64 token and its rank on each line.
The driver turns it into a tokenizer once; tasks encode Arrow batches. Each
match of the split pattern is encoded by itself, so a piece's ids are kept and
used again wherever the piece recurs. Special tokens in a text are plain text.

Where only the ids are wanted, :func:`bulk_encoder` gives the same ones in less time
and keeps no pieces, so a worker's memory doesn't grow with the corpus.

Null and empty texts have no tokens; very long ones are encoded whole. Repeated
rows are encoded alike and all stay. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer, models, pre_tokenizers

from eventlens.llm.rows import map_texts, table

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
# The same for texts in ASCII alone, where the standard library is three times as fast.
ASCII_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
               r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# The same without look-ahead, which is faster, for parts cut at RUN_ENDS: before the last
# character of each run of white space that other text follows.
PART_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN_ENDS = re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHE_BYTES = 160_000_000  # pieces kept in a worker
PIECE_BYTES = 200  # what a short piece and its ids take


def byte_characters() -> list[str]:
    """For each byte, the printable character that stands for it in a
    byte-level vocabulary: itself, or the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what is left when its bytes
    are merged by every lower rank."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = min(range(len(pairs)), key=pairs.__getitem__)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The vocabulary as a serialised tokenizer that takes single pieces."""
    names = byte_characters()

    def shown(token: bytes) -> str:
        return "".join(map(names.__getitem__, token))

    merges = [tuple(map(shown, _last_merge(t, ranks)))
              for t in sorted(ranks, key=ranks.__getitem__) if len(t) > 1]
    made = Tokenizer(models.BPE(vocab={shown(t): r for t, r in ranks.items()}, merges=merges,
                                ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return made.to_str()


def token_bytes(vocab: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = [b""] * (max(vocab.values()) + 1)
    for shown, i in vocab.items():
        tokens[i] = bytes(map(byte_of.__getitem__, shown))
    return tokens


def id_type(tokens: list[bytes]) -> np.dtype:
    """The least width that holds every id and one more, for an end token."""
    return np.dtype("<u2" if len(tokens) < 1 << 16 else "<u4")


class Codec:
    """Texts to ids and back."""

    def __init__(self, made: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the parallelism
        self._tokenizer = Tokenizer.from_str(made)
        self._split, self._split_ascii = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT).findall
        self._ids: dict[str, bytes] = {}
        self._held = 0
        self.tokens = token_bytes(self._tokenizer.get_vocab())
        self._lengths = np.array([len(t) for t in self.tokens])
        self.dtype = id_type(self.tokens)

    def _learn(self, pieces: list[str]) -> None:
        """Encodes the pieces not known yet, forgetting the others if they grow too many."""
        new = [p for p in set(pieces) if p not in self._ids]
        size = sum(map(len, new)) * 4 + len(new) * PIECE_BYTES
        if self._held + size > CACHE_BYTES:
            self._ids, self._held, new = {}, 0, list(set(pieces))
        made = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._ids.update((p, np.array(e.ids, self.dtype).tobytes()) for p, e in zip(new, made, strict=True))
        self._held += size

    def encode_bytes(self, text: str) -> bytes:
        """The ids one after another, each as ``dtype``."""
        pieces = (self._split_ascii if text.isascii() else self._split)(text)
        try:
            return b"".join(map(self._ids.__getitem__, pieces))
        except KeyError:
            self._learn(pieces)
            return b"".join(map(self._ids.__getitem__, pieces))

    def encode_array(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), self.dtype)

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of any run of ids. A character whose bytes the run holds only
        in part, at either end, becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def offsets(self, text: str, ids: np.ndarray | list[int]) -> np.ndarray:
        """First and last-plus-one character of each token; the tokens of a
        split character all span it."""
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(ids):
            return np.zeros((0, 2), np.int64)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        end = np.cumsum(self._lengths[ids])
        return np.stack([character[end - self._lengths[ids]], character[end - 1] + 1], axis=1)


@lru_cache(maxsize=2)
def codec(made: str) -> Codec:
    """The codec of a serialised tokenizer, one for each worker process."""
    return Codec(made)


@lru_cache(maxsize=2)
def bulk_encoder(made: str) -> Callable[[str], bytes]:
    """Gives the ids of a text as :meth:`Codec.encode_bytes` does."""
    tokens = token_bytes(json.loads(made)["model"]["vocab"])
    dtype = id_type(tokens)
    ids = Encoding("parts", pat_str=PART_SPLIT, special_tokens={},
                   mergeable_ranks={t: i for i, t in enumerate(tokens) if t}).encode_to_numpy

    def encode(text: str) -> bytes:
        return b"".join([ids(part).astype(dtype).tobytes() for part in RUN_ENDS.split(text)])

    return encode


def load_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir`` (default: TOKENIZER_DIR), for :func:`codec`."""
    return tokenizer_json(read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_documents(docs: DataFrame, made: str, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """Ids of every text, the first character of each token, and digests of the ids
    and of the bytes that they decode to, which are the text's own."""
    def run(texts: pa.Array) -> list:
        own = codec(made)
        names = [str(i) for i in range(len(own.tokens))]
        made_ids, starts, id_digests, byte_digests = [], [], [], []
        for text in texts.to_pylist():
            array = own.encode_array(text)
            made_ids.append(array.astype(np.int32))
            starts.append(own.offsets(text, array)[:, 0].astype(np.int32))
            ids = array.tolist()
            id_digests.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
            byte_digests.append(hashlib.sha256(own.decode_bytes(ids)).hexdigest())
        return [made_ids, starts, id_digests, byte_digests]

    return map_texts(docs, F.col(text), {"doc_id": F.col(doc_id)},
                     "ids array<int>, starts array<int>, ids_sha256 string, decoded_sha256 string", run)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return encode_documents(table(spark, data_dir, "documents"), load_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")
