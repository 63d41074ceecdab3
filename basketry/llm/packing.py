"""Packing tokenized documents into fixed-length training sequences.

Each task packs the documents it reads, so nothing is shuffled.  Whole windows are
cut from long documents first.  The rests are packed by minimum bin slack: the
longest rest opens a window, and a subset-sum search over the remaining lengths (a
bitset of reachable sums) picks the multiset that fills the window closest to
capacity.  A pattern found this way is used as often as the counts allow.  What a
window still lacks is cut from another rest.  At the end of a task the last few
tokens go into sequences whose length is a power of two, so nothing is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from basketry.llm.common import documents, id_and_text, slices, utf8_texts, worker_cache

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Token ids a task holds before it packs them, and words it remembers the ids of.
POOL_TOKENS = 1 << 23
CACHED_WORDS, CACHED_LENGTH = 200_000, 8

# Latin letters, then ASCII marks other than the apostrophe: at most two units of the vocabulary.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_symbols() -> dict[int, str]:
    """Symbols that byte-level vocabularies write for bytes: printable Latin-1 stands for itself, the rest follow from 256."""
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in itself]
    return {b: chr(256 + others.index(b)) for b in others}


class WordIds(dict):
    """Token ids (little-endian 32-bit) of white-space separated words, remembered for short words.

    For tokenizers that lower-case, drop white space and never join across it.  Plain Latin words
    go straight to the vocabulary model; everything else takes the tokenizer's full path.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.symbols = _byte_symbols()
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def unit(self, text: str) -> bytes:
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.symbols)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(text)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := _PLAIN.fullmatch(text):
            letters, marks = plain.groups()
            ids = self.unit(letters.lower()) if letters else b""
            if marks:
                ids += self[marks.encode()] if letters else self.unit(marks)
        else:
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        if len(word) <= CACHED_LENGTH:  # longer words rarely come back
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens),
        )


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to ``capacity`` from below, as length -> how many."""
    reach, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, many = min(counts[length], capacity // length), 1
        while left:  # binary parts of the count: any number up to it can be formed
            take = min(many, left)
            wider = (reach | (reach << (length * take))) & within
            if wider != reach:
                steps.append((length, take, reach))
                reach = wider
            left -= take
            many *= 2
        if reach >> capacity:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


class Pool:
    """Pieces waiting for a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_length: dict[int, list[Piece]] = {}
        self.counts: dict[int, int] = {}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length.setdefault(n, []).append(piece)
        self.counts[n] = self.counts.get(n, 0) + 1
        self.tokens += n

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.tokens -= length
        return piece

    def full_sequences(self) -> Iterator[list[Piece]]:
        """Sequences of exactly the capacity, while enough tokens are left."""
        while self.tokens >= self.capacity:
            longest = max(self.counts)
            self.counts[longest] -= 1
            chosen = fill({k: v for k, v in self.counts.items() if v}, self.capacity - longest)
            self.counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            slack = self.capacity - sum(k * v for k, v in chosen.items())
            times = min(self.counts[k] // v for k, v in chosen.items()) if not slack else 1
            for _ in range(times):
                sequence = [self.take(k) for k, v in chosen.items() for _ in range(v)]
                if slack:  # every piece left is longer than the gap
                    head, rest = self.take(min(k for k in self.counts if k > slack)).cut(slack)
                    sequence.append(head)
                    self.add(rest)
                yield sequence

    def last_sequences(self) -> Iterator[list[Piece]]:
        """The tokens left, in sequences whose lengths are powers of two."""
        pieces = [self.take(k) for k in sorted(self.counts, reverse=True) for _ in range(self.counts[k])]
        left = sum(len(p.ids) for p in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.insert(0, rest)
                room -= len(piece.ids)
                sequence.append(piece)
            yield sequence


def pack(docs: Iterator[tuple], capacity: int = SEQUENCE_TOKENS, pool_tokens: int = POOL_TOKENS) -> Iterator[list[Piece]]:
    """Sequences of pieces from ``(doc_id, ids)`` pairs; holds about ``pool_tokens`` ids at a time."""
    pool = Pool(capacity)
    for doc_id, ids in docs:
        piece = Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) >= capacity:
            whole, piece = piece.cut(capacity)
            yield [whole]
        if len(piece.ids):
            pool.add(piece)
        if pool.tokens >= pool_tokens:
            yield from pool.full_sequences()
    yield from pool.full_sequences()
    yield from pool.last_sequences()


def packed(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: where it comes from in its document and where it lies in which sequence.

    Every document ends with the id ``END_ID``; null and empty texts are that id alone.  Repeated rows are
    packed as often as they come.  ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR;
    the driver reads the file and sends it to the tasks.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    key = f"word_ids_{zlib.crc32(definition.value.encode())}"
    rows = id_and_text(docs)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_cache(key, lambda: WordIds(definition.value))
        end = np.array([END_ID], "<u4")
        id_type = None

        def encoded():
            nonlocal id_type
            for batch in slices(batches):
                id_type = batch.column("doc_id").type
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch)):
                    yield doc_id, np.concatenate([words.encode(text), end])

        number, out = TaskContext.get().partitionId() << 32, []

        def flush():
            columns = list(zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        for sequence in pack(encoded(), capacity):
            offset = 0
            for p in sequence:
                out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, number, offset))
                offset += len(p.ids)
            number += 1
            if len(out) >= 20_000:
                yield flush()
                out.clear()
        if out:
            yield flush()

    id_name = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_name}, " + ", ".join(f"{n} long" for n in names[1:]))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed(spark, documents(spark, tables_dir))
