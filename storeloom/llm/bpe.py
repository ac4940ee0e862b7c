"""Byte-pair encoding of texts and decoding of token ids.

A text is cut at the vocabulary's added tokens and then into pieces by the
byte-level split pattern. Each piece is a doubly linked list of symbols; a
priority queue holds the possible merges by rank, and entries whose symbols
have changed since they were queued are skipped. Decoding concatenates the
byte strings of the vocabulary.

The vocabulary file is read once where the job is started and broadcast; its
size is fixed by the tokenizer, not by the data.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from storeloom.llm.texts import map_values

# The split pattern of byte-level tokenizers.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters outside these ranges may belong to a Unicode version in which the
# two regular expression engines disagree; such texts are split by the library.
SETTLED = re.compile("[\x00-՗ -₎₠-ꟍ가-힣\U0001f000-\U0001faff]*")
CACHED_PIECES = 500_000
LONGEST_CACHED = 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Pieces(dict):
    """Token ids by piece, filled on demand and emptied when full."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece.encode())
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteTokenizer:
    """Encoder and decoder for one byte-level vocabulary (the JSON of a tokenizer file)."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        of_symbol = {s: b for b, s in enumerate(symbols)}
        self.first = [vocab[s] for s in symbols]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(%s)" % "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(of_symbol[c] for c in token)
        for token, i in self.added.items():
            self.bytes[i] = token.encode()
        self.pieces = _Pieces(self.merge)
        self.library_split = ByteLevel(add_prefix_space=False)

    def merge(self, data: bytes) -> list[int]:
        """Merge the bytes of one piece, lowest rank first and leftmost among equals."""
        ids = [self.first[b] for b in data]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges, queue = self.merges, []
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                queue.append((found[0], i, ids[i], ids[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # stale: a neighbour was merged meanwhile
            ids[i], ids[j] = merges[left, right][1], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((ids[i], ids[k])):
                    heapq.heappush(queue, (found[0], i, ids[i], ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], ids[i]))):
                heapq.heappush(queue, (found[0], h, ids[h], ids[i]))
        return [x for x in ids if x >= 0]

    def split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]

    def encode(self, text: str) -> np.ndarray:
        out = []
        for k, part in enumerate(self.cut.split(text) if self.added else [text]):
            if k % 2:
                out.append([self.added[part]])
            elif part:
                out.extend(map(self.pieces.__getitem__, self.split(part)))
        return np.fromiter(chain.from_iterable(out), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, ByteTokenizer] = {}


def _tokenizer(shared) -> ByteTokenizer:
    """The tokenizer of a broadcast vocabulary, built once per worker process."""
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteTokenizer(shared.value)
    return _loaded[key]


def vocabulary(spark, path: str | None = None):
    """Broadcast the tokenizer file at ``path`` (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, shared, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``ids``, the token ids of each whole text.

    A null or empty text has no tokens. The strings of added tokens inside a
    text become those tokens. Repeated rows each give a row; columns not in
    ``keep`` play no part, whatever their names.
    """
    field = T.StructField("ids", T.ArrayType(T.IntegerType()))

    def make():
        tokenizer = _tokenizer(shared)
        return lambda value: (tokenizer.encode(value or ""),)

    return map_values(docs, keep, F.col(text), make, [field])


def decode(encoded: DataFrame, shared, keep: tuple[str, ...] = ("doc_id", "ids")) -> DataFrame:
    """Return the ``keep`` columns and ``decoded``, the text that ``ids`` stand for.

    Bytes that are not UTF-8 become U+FFFD. Null or empty ids give empty text.
    """
    field = T.StructField("decoded", T.StringType())

    def make():
        tokenizer = _tokenizer(shared)
        return lambda value: (tokenizer.decode(value or []),)

    return map_values(encoded, keep, F.col("ids"), make, [field])
