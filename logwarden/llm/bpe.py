"""Byte-level BPE as a streaming transducer, and its inverse.

The encoder reads a piece of text byte by byte.  After each byte it knows the
last token of everything read so far: the one token that ends here and that
the merge list leaves unmerged beside the token before it.  A token already
read becomes final when every ending that a later token may still attach to
leads back through it.  No token is longer than the vocabulary's longest, so
only that many endings (the sufficient lookahead) stay in memory, however long
the piece is.

Words repeat, so each Python worker remembers the tokens of recent short ones.
New short words of many texts are merged together, one merge a word at a time.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.llm.tables import read_table, text_of
from logwarden.llm.vocabulary import PIECES, Vocabulary, default_file, load_vocabulary

#: Low bits of a merge's number that hold the id of the merged token; the bits above are its rank.
ID_BITS = 24
ID = (1 << ID_BITS) - 1
#: The number of two tokens that never merge.
NEVER = 1 << 60
#: About how many words' tokens a worker remembers, and the longest word it does.
REMEMBERED, LONGEST = 700_000, 40
#: Words merged together, and characters of the texts whose new words are looked for together.
WORDS_AT_ONCE, CHARS_AT_ONCE = 50_000, 1_000_000
#: Where a space and the next word begin.  A piece never reaches from before such a place to behind it.
WORD_START = re.compile(r"(?= \S)")


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after which a token boundary can no longer be reached by a new token: the longest token."""
    return max(map(len, vocabulary.ids))


class Encoder:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids, self.special = vocabulary.ids, vocabulary.special
        ids = self.ids
        self.byte_ids = [ids.get(bytes([b]), ID) for b in range(256)]
        #: Ids of two neighbours as one number -> the rank and id of their merge as one number.
        self.merges = {ids[a] << ID_BITS | ids[b]: rank << ID_BITS | ids[a + b] for (a, b), rank in vocabulary.merges.items()}
        self.lookahead = sufficient_lookahead(vocabulary)
        self.split = regex.compile(PIECES)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.kept_apart = lru_cache(maxsize=1_000_000)(self._kept_apart)
        #: Every ending of a token -> whether it is a token itself; what is missing here ends no token.
        self.endings = {t[at:]: False for t in self.ids for at in range(len(t))} | dict.fromkeys(self.ids, True)
        self.known: dict[str, bytes] = {}
        #: The merges once more, sorted for NumPy, and those of two single bytes as a table.
        pairs = np.array(sorted(self.merges.items()) or [(-1, NEVER)])
        self.pairs, self.merged = pairs[:, 0], pairs[:, 1]
        self.id_of_byte = np.array(self.byte_ids)
        self.byte_merges = self.merges_of(np.repeat(self.id_of_byte, 256), np.tile(self.id_of_byte, 256))

    def merge(self, data: bytes) -> list[int]:
        """Ids of a few bytes by the merge list: lowest rank first, leftmost first."""
        merged = self.merges.get
        ids = [self.byte_ids[b] for b in data]
        found = [merged(a << ID_BITS | b, NEVER) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) != NEVER:
            at = found.index(best)
            ids[at] = new = best & ID
            del ids[at + 1], found[at]
            if at:
                found[at - 1] = merged(ids[at - 1] << ID_BITS | new, NEVER)
            if at < len(found):
                found[at] = merged(new << ID_BITS | ids[at + 1], NEVER)
        return ids

    def _kept_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merge list leaves these two neighbours as they are."""
        return self.merge(left + right) == [self.ids[left], self.ids[right]]

    def stream(self, data: Iterator[int]) -> Iterator[int]:
        """Token ids of one piece, given byte by byte, each as soon as it is final."""
        ids, endings, kept_apart, reach = self.ids, self.endings, self.kept_apart, self.lookahead
        recent = bytearray()  # the bytes after the last final boundary
        last: list[bytes] = [b""]  # last[i]: the last token of recent[:i]
        before = b""  # the last final token
        checked = 0
        for byte in data:
            recent.append(byte)
            end = len(recent)
            read = bytes(recent[-reach:])
            for length in range(1, len(read) + 1):
                token = read[-length:]
                if endings[token]:
                    left = last[end - length] or before
                    if not left or kept_apart(left, token):
                        last.append(token)
                        break
            if end - checked >= 2 * reach:
                checked = end
                shared = self._shared_boundary(last, reach)
                if shared:
                    tokens = self._back(last, shared)
                    yield from (ids[t] for t in tokens)
                    before = tokens[-1]
                    del recent[:shared], last[:shared]
                    last[0] = b""
                    checked = len(recent)
        yield from (ids[t] for t in self._back(last, len(recent)))

    @staticmethod
    def _back(last: list[bytes], end: int) -> list[bytes]:
        tokens = []
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    @staticmethod
    def _shared_boundary(last: list[bytes], reach: int) -> int:
        """The last boundary on the way back from every ending that a later token may follow."""
        live = set(range(max(0, len(last) - reach), len(last)))
        while len(live) > 1:
            end = max(live)
            live.remove(end)
            live.add(end - len(last[end]))
        return live.pop()

    def piece(self, piece: str) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit integers."""
        data = piece.encode("utf-8", "surrogatepass")
        # A piece within the lookahead is complete before any of its tokens could be emitted.
        return array("I", self.merge(data) if len(data) <= self.lookahead else self.stream(iter(data))).tobytes()

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The numbers of the merges of neighbouring ids, ``NEVER`` where there is none."""
        asked = left << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pairs, asked), len(self.pairs) - 1)
        return np.where(self.pairs[at] == asked, self.merged[at], NEVER)

    def merge_all(self, pieces: list[bytes]) -> np.ndarray:
        """The ids of many pieces, as :meth:`merge` gives them: each where its first byte stands, -1 at other bytes."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids, owner, place = self.id_of_byte[data], np.repeat(np.arange(len(pieces)), lengths), np.arange(len(data))
        # found[i]: the merge of ids[i] with its right neighbour in the same piece.
        found = np.full(len(data), NEVER)
        found[:-1] = np.where(owner[1:] == owner[:-1], self.byte_merges[data[:-1].astype(np.int64) << 8 | data[1:]], NEVER)
        result = np.full(len(data), -1)
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(found, starts), np.diff(np.append(starts, len(ids))))
            keep = best != NEVER
            result[place[~keep]] = ids[~keep]
            at = np.flatnonzero(keep & (found == best))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]
            ids[at] = found[at] & ID
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, owner, place, found = ids[keep], owner[keep], place[keep], found[keep]
            found[at] = NEVER
            for left in (at[at + 1 < len(ids)], at[at > 0] - 1):
                left = left[owner[left] == owner[left + 1]]
                found[left] = self.merges_of(ids[left], ids[left + 1])
        return result

    def learn(self, words: Iterable[str]) -> None:
        """Remembers the ids of short words, and forgets the oldest ones once there are too many."""
        if len(self.known) > REMEMBERED:
            for word in list(islice(self.known, len(self.known) // 2)):
                del self.known[word]
        new = [w for w in set(filterfalse(self.known.__contains__, words)) if len(w) <= LONGEST and w[:1] == " " and w[1:2].strip()]
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            # Each word begins where a piece may not reach across, so all are cut as one text.
            pieces = self.split.findall("".join(some))
            ids = self.merge_all([p.encode("utf-8", "surrogatepass") for p in pieces])
            bytes_upto = np.cumsum([len(w.encode("utf-8", "surrogatepass")) for w in some])
            ends = np.cumsum(ids >= 0)[bytes_upto - 1] * 4
            data, at = ids[ids >= 0].astype("<u4").tobytes(), 0
            for word, end in zip(some, ends.tolist()):
                self.known[word] = data[at:end]
                at = end

    def words(self, text: str) -> list[str]:
        """A text cut before each space and word; the name of a special token stands alone."""
        words, at = [], 0
        for match in self.specials.finditer(text):
            words += *WORD_START.split(text[at : match.start()]), match[0]
            at = match.end()
        return words + WORD_START.split(text[at:])

    def word(self, word: str) -> bytes:
        """The ids of a word that is not remembered: a text's first one, a long one or a special token."""
        if word in self.special:
            return self.special[word].to_bytes(4, "little")
        return b"".join(map(self.piece, self.split.findall(word)))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each whole text; a special token's name in it becomes that token."""
        at = 0
        while at < len(texts):
            some, chars = [], 0
            while at < len(texts) and chars < CHARS_AT_ONCE:
                some.append(self.words(texts[at]))
                chars += len(texts[at])
                at += 1
            self.learn(chain.from_iterable(some))
            for words in some:
                found = list(map(self.known.get, words))
                if None in found:
                    found = [self.word(w) if ids is None else ids for ids, w in zip(found, words)]
                yield b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text."""
        return next(self.encode_all([text]))


class Decoder:
    """Turns ids into text through an incremental UTF-8 state machine."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        by_id = {i: t for t, i in vocabulary.ids.items()} | {i: s.encode() for s, i in vocabulary.special.items()}
        self.token = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def decode(self, ids: bytes, step: int = 1 << 16) -> str:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        token = self.token.__getitem__
        parts = [
            machine.decode(b"".join(map(token, numbers[at : at + step].tolist())))
            for at in range(0, len(numbers), step)
        ]
        return "".join(parts) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(load_vocabulary(path))


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(load_vocabulary(path))


def in_parts(texts: pa.Array, chars: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of neighbouring texts, each of at most ``chars`` bytes after its first text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // chars
    starts = [0, *(np.flatnonzero(upto[1:] != upto[:-1]) + 1).tolist(), len(texts)]
    yield from ((start, end - start) for start, end in zip(starts, starts[1:]) if end > start)


def tokenize_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every document: its token ids and the text they decode to.

    The ids are the bytes of little-endian unsigned 32-bit integers.  Null text
    counts as empty text, which has no ids.  Rows keep their number and order,
    repeated ones too; other columns are not read.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, decode = encoder(vocabulary_file).encode_all, decoder(vocabulary_file).decode
        for batch in batches:
            # A batch may hold many long texts; only a few at a time stand in memory with their ids.
            for start, length in in_parts(batch["text"], CHARS_AT_ONCE):
                part = batch.slice(start, length)
                ids = list(encode_all(part["text"].to_pylist()))
                decoded = pa.array(map(decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    schema = T.StructType([T.StructField("doc_id", given.schema["doc_id"].dataType), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return given.mapInArrow(tokenize, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of ``documents``."""
    return tokenize_documents(read_table(spark, folder, "documents"), default_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
