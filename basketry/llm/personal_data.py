"""Personal data in text: fixed formats, and identifiers learned from the words before them.

E-mail and IP addresses, card and phone numbers are found by their formats.  They are the
seeds.  The one or two words before an identifier form a pattern ("card no."), and patterns
and identifiers form a graph that is scored in rounds: a pattern is as reliable as the share
of its occurrences that reliable identifiers follow, an identifier as reliable as the
patterns it follows.  What stands behind a reliable pattern and looks like an identifier is
then found as well, even though no format fits it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, free_name, id_and_text, slices, written

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
RELIABLE = 0.5
SUPPORT = 3  # different identifiers a pattern needs
# Patterns that every task may hold; more are joined to the texts.
HELD_PATTERNS = 200_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LIKELY = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?: [0-9()-]+(?!\S))*")
_EDGES = ".,;:!?\"'()[]<>{}"
Span = tuple[int, int, int]  # start, place in KINDS, end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest local part before it and a domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_formats(text: str) -> list[Span]:
    """Spans of all identifiers with a known format, by start, then kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def patterns_before(text: str, start: int) -> list[str]:
    """The last word and the last two words before a position that begins a word."""
    if start and not text[start - 1].isspace():
        return []
    size = 80
    while len(words := text[max(0, start - size) : start].lower().split()) < 3 and size < start:
        size *= 8  # the first word found may be cut
    words = words[-2:]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def likely_identifiers(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Words with a digit or ``@`` that no span in ``taken`` overlaps, without the punctuation around them."""
    taken = sorted(taken)
    i, covered = 0, 0
    for m in _LIKELY.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            covered = max(covered, taken[i][2])
            i += 1
        word = m[0].strip(_EDGES)
        if len(word) >= 4 and covered <= m.start():
            start = m.start() + m[0].index(word)
            yield start, start + len(word)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each identifier with each pattern before it; kind -1 where no format fits."""
    for batch in slices(batches):
        seen: Counter = Counter()
        for text in pc.fill_null(batch.column("text"), "").to_pylist():
            spans = fixed_formats(text)
            for start, kind, end in [*spans, *((a, -1, b) for a, b in likely_identifiers(text, spans))]:
                name = xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1
                seen.update((pattern, name, kind) for pattern in patterns_before(text, start))
        columns = list(zip(*((*key, n) for key, n in seen.items()))) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64()))], ["pattern", "name", "kind", "n"]
        )


def _count_patterns(rows: DataFrame, common: DataFrame, patterns) -> DataFrame:
    """How often each pattern in ``common`` occurs at all, whatever follows; ``patterns`` holds them where they are few."""

    def run_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: Counter = Counter()
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                words = text.lower().split()
                total.update(words)
                total.update(map(" ".join, zip(words, words[1:])))
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["pattern", "n"])

    if patterns is None:
        counted = rows.select("text").mapInArrow(run_all, "pattern string, n long").join(common.select("pattern"), "pattern", "left_semi")
        return counted.groupBy("pattern").agg(F.sum("n").alias("total"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        wanted = patterns.value
        firsts = {p.split(" ")[0] for p in wanted if " " in p}
        for batch in slices(batches):
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                words = text.lower().split()
                total.update(w for w in words if w in wanted)
                total.update(p for a, b in zip(words, words[1:]) if a in firsts and (p := f"{a} {b}") in wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["pattern", "n"])

    return rows.select("text").mapInArrow(run, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("total"))


def reliable_patterns(spark: SparkSession, rows: DataFrame, held: int = HELD_PATTERNS) -> DataFrame:
    """``pattern, kind``: patterns after which an identifier is to be expected, with its kind."""
    graph = written(
        spark, rows.select("text").mapInArrow(_occurrences, "pattern string, name long, kind int, n long").groupBy("pattern", "name", "kind").agg(F.sum("n").alias("n")),
        "identifier-patterns",
    )
    common = written(spark, graph.groupBy("pattern").agg(F.count("*").alias("names")).where(F.col("names") >= SUPPORT), "common-patterns")
    patterns = [r[0] for r in common.select("pattern").limit(held + 1).collect()]
    if not patterns or not graph.where("kind >= 0").take(1):
        return spark.createDataFrame([], "pattern string, kind int")
    few = len(patterns) <= held
    beside = F.broadcast if few else lambda table: table
    totals = _count_patterns(rows, common, spark.sparkContext.broadcast(frozenset(patterns)) if few else None)
    graph = written(spark, graph.join(beside(totals), "pattern"), "scored-patterns")
    known = graph.where("kind >= 0").select("name", "kind", F.lit(1.0).alias("trust")).distinct()
    unknown = graph.where("kind < 0").select("pattern", "name", "n")
    trusted = known
    for _ in range(ROUNDS):
        links = graph.drop("kind").join(trusted, "name").groupBy("pattern", "total", "kind")
        scored = written(spark, links.agg((F.sum(F.col("n") * F.col("trust")) / (F.col("total") + 1)).alias("trust")).drop("total"), "pattern-trust")
        learned = unknown.join(beside(scored), "pattern").groupBy("name", "kind").agg(
            (F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("trust")
        )
        trusted = known.union(learned)
    best = scored.groupBy("pattern").agg(F.max(F.struct("trust", "kind")).alias("best")).where(F.col("best.trust") >= RELIABLE)
    return best.select("pattern", "best.kind")


def _with_patterns(
    spark: SparkSession, rows: DataFrame, held: int
) -> tuple[DataFrame, Callable[[pa.RecordBatch], Iterable[dict[str, int]]]]:
    """The rows, and what gives the reliable patterns to look for in each row of a batch."""
    learned = reliable_patterns(spark, rows.select("text"), held)
    found = learned.limit(held + 1).collect()
    if len(found) <= held:
        patterns = spark.sparkContext.broadcast({r[0]: r[1] for r in found})
        return rows, lambda batch: repeat(patterns.value, batch.num_rows)

    row_key, row_patterns = free_name(rows, "row_key"), free_name(rows, "row_patterns")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = []
            for key, text in zip(batch.column(row_key).to_pylist(), pc.fill_null(batch.column("text"), "").to_pylist()):
                before = {p for start, _ in likely_identifiers(text, fixed_formats(text)) for p in patterns_before(text, start)}
                pairs += [(key, p) for p in before]
            keys, names = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(names, pa.string())], [row_key, "pattern"])

    keyed = written(spark, rows.withColumn(row_key, F.monotonically_increasing_id()), "keyed-texts")
    own = keyed.select(row_key, "text").mapInArrow(asked, f"{row_key} long, pattern string").join(written(spark, learned, "reliable-patterns"), "pattern")
    own = own.groupBy(row_key).agg(F.collect_list(F.struct("pattern", "kind")).alias(row_patterns))
    return keyed.join(own, row_key, "left"), lambda batch: (
        {p["pattern"]: p["kind"] for p in of or []} for of in batch.column(row_patterns).to_pylist()
    )


def all_spans(text: str, patterns: dict[str, int]) -> tuple[list[Span], list[Span]]:
    """Spans by format, and those that follow a reliable pattern."""
    fixed = fixed_formats(text)
    learned = []
    if patterns:
        for start, end in likely_identifiers(text, fixed):
            kinds = [patterns[p] for p in reversed(patterns_before(text, start)) if p in patterns]
            if kinds:
                learned.append((start, kinds[0], end))
    return fixed, learned


def personal_data(spark: SparkSession, docs: DataFrame, held: int = HELD_PATTERNS) -> DataFrame:
    """``doc_id`` and ``found``, an array of ``kind, start, end, learned`` by start and kind, of every row.

    Positions count characters, the end excluded.  Null and empty texts hold nothing; repeated rows are
    each returned.
    """
    rows = id_and_text(docs)
    texts, patterns_of = _with_patterns(spark, rows, held)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text, patterns in zip(pc.fill_null(batch.column("text"), "").to_pylist(), patterns_of(batch)):
                fixed, learned = all_spans(text, patterns)
                both = sorted([(*s, False) for s in fixed] + [(*s, True) for s in learned])
                found.append([{"kind": KINDS[k], "start": a, "end": b, "learned": new} for a, k, b, new in both])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, found array<struct<kind:string,start:long,end:long,learned:boolean>>")


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind in brackets; where spans overlap, the whole stretch takes the first one's kind."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(spark: SparkSession, docs: DataFrame, held: int = HELD_PATTERNS) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null texts stay null."""
    rows, patterns_of = _with_patterns(spark, docs, held)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text, patterns in zip(batch.column("text").to_pylist(), patterns_of(batch)):
                fixed, learned = all_spans(text or "", patterns)
                texts.append(redact(text, fixed + learned) if fixed or learned else text)
            batch = batch.select(columns)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.column(place).type))

    return rows.mapInArrow(run, docs.schema)


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of identifiers of each fixed format in every document, and where all identifiers lie."""
    found = personal_data(spark, documents(spark, tables_dir))
    fixed = F.filter("found", lambda s: ~s["learned"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(line(fixed).cast("binary"), 256).alias("base_sha256"), line(F.col("found")).alias("spans"),
    )
