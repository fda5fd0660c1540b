"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A text is cut into pieces by a fixed pattern, and each piece is encoded on its
own. Every byte prefix of a piece has exactly one valid encoding, which ends in
one token. So a table with the last token of each prefix holds the encodings of
all prefixes, and a longer prefix follows from shorter ones: its last token is
the one that may stand behind the last token of the prefix before it. Such a
table can be continued when bytes are appended, and after an edit it only has
to be redone until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import re
import sys
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.session import ship_package

# The split pattern that the rank files are made for.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# What the pattern's \s stands for.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Long pieces are looked up from the front in steps, to keep the recursion flat.
FILL_STEP = 64
REMEMBERED_WORDS = 700_000
REMEMBERED_IN_A_TASK = 300_000
# Results are passed on after so many rows: a batch can hold tens of megabytes of text.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 bytes and an id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens with their ranks, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._spines: dict[tuple[bytes, bool], list[tuple[bytes, float]] | None] = {}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.known: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.longest = max(map(len, ranks))
        # The rank of every token that its own merges give, and -1 for bytes
        # that only end one.
        self.endings = {token[k:]: -1 for token in ranks for k in range(len(token))}
        self.endings.update((token, rank) for token, rank in ranks.items() if self.spine(token, False))

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; None if merging its bytes
        never gives the token."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def spine(self, token: bytes, right: bool) -> list[tuple[bytes, float]] | None:
        """The parts that stand at one edge of ``token`` while it is merged, each
        with the rank of the merge that ends it; the token itself never ends."""
        if (token, right) not in self._spines:
            found, ends, part = [], float("inf"), token
            while True:
                found.append((part, ends))
                if len(part) == 1:
                    break
                pair = self.halves(part)
                if pair is None:
                    found = None
                    break
                ends, part = self.ranks[part], pair[right]
            self._spines[token, right] = found
        return self._spines[token, right]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again:
        no part at the edge of one merges with one of the other in time. Every
        token may follow the start of a piece, -1."""
        fits = True
        if left >= 0:
            a, b = self.spine(self.tokens[left], True), self.spine(self.tokens[right], False)
            i, j = len(a) - 1, len(b) - 1
            while fits:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                rank = self.ranks.get(x + y)
                # Of equal merges the leftmost is done first.
                fits = rank is None or not (rank < x_ends and rank <= y_ends)
                if i == j == 0:
                    break
                if x_ends <= y_ends:
                    i -= 1
                else:
                    j -= 1
        return fits


class PrefixTable:
    """The last token of every byte prefix of a piece, found when it is needed."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = data
        self.last: dict[int, int] = {0: -1}

    def append(self, more: bytes) -> None:
        """Longer prefixes don't change what is known of the shorter ones."""
        self.data += more

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange the bytes from ``start`` to ``end`` for ``new``. Prefixes that
        end behind the change are looked up again until as many in a row as the
        longest token has bytes end as before; then all later ones do."""
        old = PrefixTable(self.vocabulary, self.data)
        old.last = self.last
        shift = len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = {at: token for at, token in old.last.items() if at <= start}
        agreed = 0
        for at in range(start + len(new) + 1, len(self.data) + 1):
            agreed = agreed + 1 if self.last_token(at) == old.last_token(at - shift) else 0
            if agreed == self.vocabulary.longest:
                self.last.update((was + shift, token) for was, token in old.last.items() if was + shift > at)
                break

    def last_token(self, length: int) -> int:
        """The one token that ends the encoding of the prefix of this length."""
        found = self.last.get(length)
        if found is None:
            data, endings = self.data, self.vocabulary.endings
            fitting = []
            for start in range(length - 1, -1, -1):
                token = endings.get(data[start:length])
                if token is None:
                    break
                if token >= 0:
                    fitting.append((start, token))
            for start, found in reversed(fitting):
                before = self.last_token(start)
                behind = self.vocabulary.known[before]
                if found not in behind:
                    behind[found] = self.vocabulary.follows(before, found)
                if behind[found]:
                    break
            self.last[length] = found
        return found

    def tokens(self, length: int | None = None) -> list[int]:
        """Encoding of the prefix of this length, of the whole piece if None."""
        at, found = len(self.data) if length is None else length, []
        for shorter in range(FILL_STEP, at, FILL_STEP):
            self.last_token(shorter)
        while at:
            found.append(self.last_token(at))
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder(dict):
    """Encodings of words as little-endian 32-bit ids; the first ``remembered`` are kept.

    A word here is a run without white space and the one space before it. Pieces
    never reach over its ends, so words can be looked up whole."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.vocabulary = vocabulary
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        ids = array("I")
        for piece in PIECES.findall(word):
            data = piece.encode()
            # A piece that is a token stands for itself, even if no merges lead to it.
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                ids.extend(PrefixTable(self.vocabulary, data).tokens())
            else:
                ids.append(whole)
        if sys.byteorder == "big":
            ids.byteswap()
        packed = ids.tobytes()
        if len(self) < self.remembered:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORDS.findall(text)))


_encoders: dict[str, Encoder] = {}


def _encoder(shared: Broadcast, name: str) -> Encoder:
    """The worker process's encoder, with what it has met so far."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(shared.value)
    return _encoders[name]


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
                 keep_words: bool = True) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the whole text as little-endian
    unsigned 32-bit integers, of every row. A null text counts as empty and has
    no tokens; special tokens in a text are ordinary text.

    Worker processes keep their encoder and the words they have met from task to task,
    up to about 170 MB each, even when they go on with other steps. Without ``keep_words``
    every task remembers fewer words, and frees them at its end."""
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(Vocabulary(ranks)), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared, name) if keep_words else Encoder(shared.value, REMEMBERED_IN_A_TASK)
        for batch in _few_rows(batches):
            packed = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "tokens"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the ids in ``tokens`` stand for."""
    spark: SparkSession = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in _few_rows(batches):
            texts = [b"".join(map(token, array("I", t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, decoded binary")
