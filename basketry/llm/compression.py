"""Language-model scores by prediction by partial matching (PPM) over bytes.

Byte contexts up to ``ORDER`` bytes long are counted over all training texts.  A byte
seen in the longest known context is coded there; otherwise an escape (method C: as
likely as the context has distinct followers) leads to the next shorter context, where
the bytes already ruled out are excluded.  A context is known from ``LEAST`` occurrences
on, however large the corpus is.

A byte's cost depends on the ``ORDER`` bytes before it only.  So the documents are cut into
slices, and each slice asks for the costs of its distinct runs of bytes.  Runs are dealt into
buckets by the last ``NEAR`` bytes of the context, so that a bucket holds all that is counted
for its longer contexts; the counts of the shorter ones, of which there are few, are known to
all.  Counts are added up within groups of slices first, and then over all groups.  What comes
out, the costs of a bucket's distinct runs, goes back to each group of slices.  No task ever
holds the whole model, nor all requests for a context.

The same way every document gets a baseline: its log probability under smoothed word
frequencies of the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, fold, fold_of, id_and_text, slices, utf8_texts, written

ORDER = 6
NEAR = 3
LEAST = 2
FOLDS, HELD_OUT = 5, 1
END = 0xFF  # never part of UTF-8; closes a text and is the context its first byte sees
COUNTED_BYTES = 1 << 20  # text whose contexts are looked at together, at some 60 bytes of memory each
ADDED_CODES = 1 << 18  # codes sorted at once when counts are added up
SLICE_BYTES = 32 << 20
GROUP_SLICES = 256  # slices whose requests may meet in one task
BUCKET_KEYS = 1 << 21  # words or runs of bytes, as asked for by a group of slices, that one task adds up
_NEAR_MASK = (1 << 8 * NEAR) - 1
_MIX = 0x9E3779  # odd, so that it can be undone
_UNMIX = pow(_MIX, -1, _NEAR_MASK + 1)
_END_WORD = b" "  # no word holds a space


def joined(texts: list[bytes]) -> np.ndarray:
    """The texts as one byte array, each followed by ``END``."""
    return np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)


def gram_codes(stream: np.ndarray, order: int = ORDER, skip: int = 0) -> np.ndarray:
    """For each byte, the ``order`` context bytes and the byte itself, packed into one number.

    ``stream`` is a series of texts closed by ``END``; contexts of a text begin with ``END`` and never look further back.
    The first ``skip`` bytes are context only.
    """
    padded = np.concatenate([np.full(order, END, np.uint8), stream]).astype(np.int64)
    codes = np.zeros(len(stream), np.int64)
    for back in range(order + 1):
        codes |= padded[order - back : order - back + len(stream)] << (8 * back)
    ends = np.flatnonzero(stream == END)
    for back in range(1, order):  # all that lies beyond the last text's end is END as well
        after = ends[ends + back < len(stream)] + back
        codes[after] |= (1 << 8 * (order + 1)) - (1 << 8 * (back + 1))
    return codes[skip:]


def grams(stream: np.ndarray, order: int = ORDER, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The distinct :func:`gram_codes` and how often each occurs."""
    codes = np.sort(gram_codes(stream, order, skip))
    firsts = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1))
    return codes[firsts], np.diff(firsts, append=len(codes))


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several results of :func:`grams` as one; the codes of each part are sorted, and added up range by range."""
    longest = max((codes for codes, _ in parts), key=len)
    step = max(1, ADDED_CODES * len(longest) // max(1, sum(len(codes) for codes, _ in parts)))
    edges = longest[step::step]
    cuts = [[0, *map(int, np.searchsorted(codes, edges)), len(codes)] for codes, _ in parts]
    found = []
    for i in range(len(edges) + 1):
        own = [(codes[cut[i] : cut[i + 1]], counts[cut[i] : cut[i + 1]]) for (codes, counts), cut in zip(parts, cuts)]
        codes, counts = (np.concatenate(column) for column in zip(*own))
        order = np.argsort(codes, kind="stable")  # fast on parts that are sorted already
        codes = codes[order]
        firsts = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1))
        found.append((codes[firsts], np.add.reduceat(counts[order], firsts, dtype=counts.dtype) if len(codes) else counts))
    return tuple(np.concatenate(column) for column in zip(*found))


def pieces(stream: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, int]]:
    """The stream in parts of bounded size, each with the context before it and that context's length."""
    for begin in range(0, len(stream), COUNTED_BYTES):
        before = min(order, begin)
        yield stream[begin - before : begin + COUNTED_BYTES], before


def keys_of(codes: np.ndarray) -> np.ndarray:
    """Codes as numbers whose upper bits spread evenly, alike for all codes with the same last ``NEAR`` context bytes."""
    near = ((codes >> 8) & _NEAR_MASK) * _MIX & _NEAR_MASK
    return (near.astype(np.uint64) << np.uint64(64 - 8 * NEAR)) | (((codes >> 8 * (NEAR + 1)) << 8) | (codes & 0xFF)).astype(np.uint64)


def codes_of(keys: np.ndarray) -> np.ndarray:
    """Undo :func:`keys_of`."""
    near = (keys >> np.uint64(64 - 8 * NEAR)).astype(np.int64) * _UNMIX & _NEAR_MASK
    rest = (keys & np.uint64((1 << 64 - 8 * NEAR) - 1)).astype(np.int64)
    return ((rest >> 8) << 8 * (NEAR + 1)) | (near << 8) | (rest & 0xFF)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes, kind: type) -> np.ndarray:
    size, n = np.dtype(kind).itemsize, int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], n * size, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.frombuffer(planes.reshape(size, n).T.tobytes(), kind)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys, packed by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


@dataclass
class Chances:
    """What is known of each code once contexts up to some length have been looked at."""

    n: np.ndarray  # how often the byte follows the context
    total: np.ndarray  # how often the context occurs
    kinds: np.ndarray  # how many different bytes follow it
    below: np.ndarray  # chance of the byte once this context has been escaped from
    chance: np.ndarray  # chance of the byte in the longest known context


def with_contexts(codes: np.ndarray, n: np.ndarray, lengths: range, shorter: Chances | None = None) -> Chances:
    """Go on from ``shorter`` to contexts of the given lengths; ``codes`` must hold all that is counted for each context."""
    for k in lengths:
        entries, entry = np.unique(codes & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        seen = np.bincount(entry, n, len(entries))
        context = np.unique(entries >> 8, return_inverse=True)[1]
        summed = lambda x: np.bincount(context, x)[context][entry]
        total, kinds = summed(seen), summed(seen > 0)
        if shorter is None:
            below = 1 / np.maximum(1, 256 - kinds)
        else:
            example = np.empty(len(entries), np.int64)
            example[entry] = np.arange(len(codes))
            left = shorter.total - summed(np.where(seen > 0, shorter.n[example], 0))  # followers not yet excluded
            new = shorter.kinds - kinds
            size = np.maximum(left + new, 1)
            below = np.where(shorter.n > 0, shorter.n / size, np.where(new > 0, new / size, 1) * shorter.below)
        own, size = seen[entry], np.maximum(total + kinds, 1)
        chance = np.where(own > 0, own / size, np.where(kinds > 0, kinds / size, 1) * below)
        if shorter is not None:
            chance = np.where(total >= LEAST, chance, shorter.chance)
        shorter = Chances(own, total, kinds, below, chance)
    return shorter


def short_contexts(sliced: DataFrame, order: int) -> tuple[np.ndarray, Chances]:
    """All codes cut to contexts shorter than ``NEAR``, sorted, and their chances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("grams").to_pylist(), batch.column("gram_counts").to_pylist()):
                codes, place = np.unique(codes_of(np.cumsum(unpacked(keys, np.uint64))) & _NEAR_MASK, return_inverse=True)
                n = np.bincount(place, unpacked(counts, np.uint32), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    found = sliced.select("grams", "gram_counts").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, n = (found.column(c).to_numpy() for c in ("code", "n"))
    by_code = np.argsort(codes)
    return codes[by_code], with_contexts(codes[by_code], n[by_code], range(min(order + 1, NEAR)))


def _word_hashes(words: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)


def _read_slices(rows: DataFrame, order: int) -> DataFrame:
    """One row per slice of documents: its text, and its distinct words and runs of bytes with their training counts."""
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=SLICE_BYTES):
            texts, ids = utf8_texts(batch), batch.column("doc_id")
            trains = [fold_of(i, FOLDS) != HELD_OUT for i in ids.to_pylist()]
            words: Counter = Counter()
            for text, own in zip(texts, trains):
                if own:
                    words.update(text.lower().split())
                else:  # held-out texts only ask
                    words.update(dict.fromkeys(text.lower().split(), 0))
            words[_END_WORD] = sum(trains)
            hashes = _word_hashes(words, len(words))
            by_hash = np.argsort(hashes)
            trained = np.fromiter(words.values(), np.uint32, len(words))[by_hash]
            hashes = hashes[by_hash]
            del words, by_hash
            parts: list = []
            for wanted in (True, False):
                stream = joined([text for text, own in zip(texts, trains) if own == wanted])
                for piece, before in pieces(stream, order):
                    codes, counts = grams(piece, order, before)
                    parts.append((codes, (counts * wanted).astype(np.uint32)))
                    if len(parts) == 9:
                        parts = [added_up(parts)]
            del stream, piece
            codes, counts = added_up(parts)
            del parts
            keys = keys_of(codes)
            del codes
            by_key = np.argsort(keys)
            keys, counts = keys[by_key], counts[by_key]
            del by_key
            blob = lambda x: pa.array([x], pa.binary())
            row = pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays([0, batch.num_rows], ids),
                 blob(pa.compress(joined(texts), "zstd", asbytes=True)), pa.array([sum(map(len, texts)) + len(texts)]),
                 pa.array([len(hashes)]), blob(_steps(hashes)), blob(packed(trained)),
                 pa.array([len(keys)]), blob(_steps(keys)), blob(packed(counts))],
                ["slice", "doc_id", "text", "n_bytes", "n_words", "words", "word_counts", "n_grams", "grams", "gram_counts"],
            )
            del texts, hashes, trained, keys, counts  # not needed while the row is sent
            yield row
            number += 1

    return rows.mapInArrow(
        run, f"slice long, doc_id array<{id_type}>, text binary, n_bytes long, "
        "n_words long, words binary, word_counts binary, n_grams long, grams binary, gram_counts binary"
    )


def _keys_in(group: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpacked(x, np.uint64)) for x in group.column("keys").to_pylist()]


def _summed(requests: DataFrame, by: list[str], answer: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The distinct keys of each group with their summed counts, or with what ``answer`` makes of keys and counts."""

    def add(group: pa.Table) -> pa.Table:
        parts = zip(_keys_in(group), (unpacked(x, np.uint64) for x in group.column("counts").to_pylist()))
        keys, counts = added_up(list(parts))
        values = counts if answer is None else answer(keys, counts)
        return pa.table({
            **{c: group.column(c).slice(0, 1) for c in by}, "keys": pa.array([_steps(keys)], pa.binary()), "counts": pa.array([packed(values)], pa.binary()),
            "distinct": [int((counts > 0).sum())], "total": [int(counts.sum())],
        })

    return requests.groupBy(*by).applyInArrow(add, ", ".join(f"{c} int" for c in by) + ", keys binary, counts binary, distinct long, total long")


def _answers(
    spark: SparkSession, sliced: DataFrame, kind: str, answer: Callable[[np.ndarray, np.ndarray], np.ndarray] | None, value: type
) -> tuple[DataFrame, DataFrame]:
    """The model's rows ``bucket, keys, counts, distinct, total``, and for every slice and bucket the values of the slice's own keys.

    ``kind`` is ``word`` or ``gram``; buckets are ranges of keys.
    """
    asked, n_slices = sliced.agg(F.sum(f"n_{kind}s"), F.count("*")).first()
    groups = max(1, -(-n_slices // GROUP_SLICES))
    bits = min(8 * NEAR, max(0, math.ceil(math.log2(max(1, (asked or 0) / groups / BUCKET_KEYS)))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("slice", f"{kind}s", f"{kind}_counts"))):
                keys, counts = np.cumsum(unpacked(keys, np.uint64)), unpacked(counts, np.uint32).astype(np.uint64)
                edges = np.searchsorted(keys, np.array([b << (64 - bits) for b in range(1, 1 << bits)], np.uint64)) if bits else []
                cuts = [0, *map(int, edges), len(keys)]
                filled = [(b, x, y) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in filled], pa.int32()), pa.array([hash(number) % groups] * len(filled), pa.int32()),
                     pa.array([number] * len(filled), pa.int64()), pa.array([_steps(keys[x:y]) for _, x, y in filled], pa.binary()),
                     pa.array([packed(counts[x:y]) for _, x, y in filled], pa.binary())],
                    ["bucket", "part", "slice", "keys", "counts"],
                )

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        known, values = _keys_in(right)[0], unpacked(right.column("counts")[0].as_py(), value)
        found = [packed(values[np.searchsorted(known, keys)]) for keys in _keys_in(left)]
        return pa.table({"slice": left.column("slice"), "bucket": left.column("bucket"), "answers": pa.array(found, pa.binary())}) if left.num_rows else (
            pa.table({"slice": pa.array([], pa.int64()), "bucket": pa.array([], pa.int32()), "answers": pa.array([], pa.binary())}))

    requests = sliced.select("slice", f"{kind}s", f"{kind}_counts").mapInArrow(split, "bucket int, part int, slice long, keys binary, counts binary")
    partial = _summed(requests, ["bucket", "part"]) if groups > 1 else requests
    model = written(spark, _summed(partial, ["bucket"], answer), f"{kind}-model")
    sent = model.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), "keys", "counts")
    asking = requests.select("bucket", "part", "slice", "keys")
    return model, asking.groupBy("bucket", "part").cogroup(sent.groupBy("bucket", "part")).applyInArrow(look_up, "slice long, bucket int, answers binary")


def _score(texts: np.ndarray, keys: np.ndarray, costs: np.ndarray, order: int) -> np.ndarray:
    """log10 probability of each text of a stream, given its distinct keys in order and their costs."""
    total = np.zeros(np.count_nonzero(texts == END))
    first = 0
    for piece, before in pieces(texts, order):
        own, place = np.unique(keys_of(gram_codes(piece, order, before)), return_inverse=True)
        closed = np.cumsum(piece[before:] == END)
        spent = np.bincount(np.concatenate([[0], closed[:-1]]), costs[np.searchsorted(keys, own)][place])
        total[first : first + len(spent)] += spent
        first += int(closed[-1])
    return total


def text_scores(spark: SparkSession, docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Model and baseline log10 probability of every document row.

    Learns from documents outside the held-out fold.  Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``; a document's end counts as a token.  Null and empty texts are
    their end alone; repeated rows each count and are each returned.  Without training documents every
    word is unknown and all bytes are equally likely.
    """
    rows = id_and_text(docs)
    sliced = written(spark, _read_slices(rows, order), "text-slices")
    short, chances = short_contexts(sliced, order)
    shared = spark.sparkContext.broadcast((short, astuple(chances)))

    def costs_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        short, chances = shared.value
        codes = codes_of(keys)
        place = np.searchsorted(short, codes & _NEAR_MASK)
        return np.log10(with_contexts(codes, counts, range(NEAR, order + 1), Chances(*(x[place] for x in chances))).chance).astype(np.float32)

    words, word_counts = _answers(spark, sliced, "word", None, np.uint64)
    _, costs = _answers(spark, sliced, "gram", costs_of, np.float32)
    distinct, known = (x or 0 for x in words.agg(F.sum("distinct"), F.sum("total")).first())
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.slice(0, 1)
        answers = sorted(zip(*(right.column(c).to_pylist() for c in ("kind", "bucket", "answers"))))
        of = lambda kind, type_: np.concatenate([unpacked(x, type_) for k, _, x in answers if k == kind])
        texts = np.frombuffer(pa.decompress(row.column("text")[0].as_py(), row.column("n_bytes")[0].as_py(), "zstd", asbytes=True), np.uint8)
        keys = np.cumsum(unpacked(row.column("grams")[0].as_py(), np.uint64))
        score = _score(texts, keys, of("gram", np.float32), order)
        del keys
        places: dict[bytes, int] = {_END_WORD: 0}
        tokens = [
            np.fromiter((places.setdefault(w, len(places)) for w in [*text.lower().split(), _END_WORD]), np.uint32)
            for text in texts.tobytes().split(b"\xff")[:-1]
        ]
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        counts = np.empty(len(places))
        counts[np.argsort(_word_hashes(places, len(places)))] = of("word", np.uint64)
        token = np.concatenate(tokens)
        logs = np.log10((counts + 0.5) / (known + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": row.column("doc_id").combine_chunks().flatten(), "n_tokens": sizes,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[token], starts),
            "base_score": np.add.reduceat(logs[token], starts), "score": score,
        })

    answers = word_counts.withColumn("kind", F.lit("word")).union(costs.withColumn("kind", F.lit("gram")))
    scored = sliced.select("slice", "doc_id", "text", "n_bytes", "grams").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        finish, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
        F.lit(known).cast("long").alias("train_tokens"), "base_score", "score",
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and under word frequencies."""
    return text_scores(spark, documents(spark, tables_dir))
