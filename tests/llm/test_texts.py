"""Text operators against brute force, on small made-up documents with odd rows among them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from basketry.llm import contamination, packing, personal_data, simhash

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean".split()


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, n))


# Made up for the tests: repeated rows, null and blank texts, a null id, a very long text, and columns
# named like those the operators use inside.
TEXTS = [
    (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 40)), (3, prose(2, 40)), (4, None), (5, ""), (6, " \n\t "),
    (None, prose(3, 30)), (7, "One"), (8, "one TWO"), (9, prose(4, 40_000)), (10, prose(1, 60).replace("amber", "amber,", 1)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "bits", 1, "hits") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, region int, start string").repartition(3)


def test_near_duplicates_are_the_components_of_close_fingerprints(spark, docs):
    got = simhash.near_duplicates(spark, docs).collect()
    assert len(got) == len(TEXTS)
    prints = sorted({int(r.fingerprint, 16) for r in got})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for r in got:
        mine = [x.doc_id for x in got if group[int(x.fingerprint, 16)] == group[int(r.fingerprint, 16)] and x.doc_id is not None]
        assert r.component_id == (min(mine) if mine else None)
    assert {r.fingerprint for r in got if r.doc_id in (4, 5, 6)} == {"0" * 16}


def test_fingerprints_hold_the_majority_of_each_bit_of_the_shingle_hashes(spark):
    from pyspark.sql import functions as F

    texts = ["One", "one\vTWO", "a b c", prose(6, 9) + " \u00c9T\u00c9 \u00c4 a\u00a0b", "x " * 50, prose(7, 300)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_join_exactly_what_chains_of_close_fingerprints_join(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "REGION_FINGERPRINTS", 40)  # several regions from a few fingerprints
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 3000)  # and regions halved inside their tasks
    draw = np.random.default_rng(distance)
    bits = {int(x) for x in draw.integers(0, 1 << 62, 60)}
    for x in list(bits)[:40]:
        for flips in range(1, 6):
            bits.add(x ^ sum(1 << int(b) for b in draw.choice(62, flips, replace=False)))
    nodes = sorted(bits)

    def components(pairs):
        label = {n: n for n in nodes}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    got = [(r.a, r.b) for r in simhash.links(spark.createDataFrame([(n,) for n in nodes], "bits long"), distance).collect()]
    close = [(a, b) for i, a in enumerate(nodes) for b in nodes[:i] if (a ^ b).bit_count() <= distance]
    assert components(got) == components(close)


def test_contamination_matches_a_search_at_every_position(spark, docs):
    items = [(1, prose(1, 60)[50:250]), (2, "one two"), (3, None), (4, "?!"), (4, prose(2, 40)), (None, prose(4, 300))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for name, text in items:
        words = re.findall("[a-z0-9]+", (text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if name is None else str(name))
    expected = Counter()
    for doc_id, text in TEXTS:
        words, hit, names = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= found
        expected[doc_id, len(words), len(hit), tuple(sorted(names)), 0 < len(hit) * 20 >= len(words)] += 1
    for block in (contamination.BLOCK_BYTES, 300):
        got = contamination.with_verdict(contamination.contamination(spark, docs, bench, block_bytes=block)).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"])), r.contaminated) for r in got) == expected
    empty = contamination.contamination(spark, docs, bench.limit(0)).collect()
    assert len(empty) == len(TEXTS) and not any(r["items"] for r in empty)


def test_a_short_item_inside_a_longer_passage_leaves_its_hits_whole(spark):
    words = [f"w{i}" for i in range(300)]
    bench = spark.createDataFrame([(1, " ".join(words[100:130])), (2, " ".join(words[105:113]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = contamination.with_verdict(contamination.contamination(spark, docs, bench)).first()
    assert (row.n_hit, row.contaminated, row["items"]) == (30, True, ["1", "2"])


def test_packing_gives_back_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    odd = [(20, "Don't stop... C'est l'été!! naïve_1 ÀÉ ß ς Σ 12.5% \x1cx é ### <|endoftext|>tail"), (21, "ΑΣ ﬁ １ 語語 🙂🙂a")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in TEXTS + odd}
    got = packing.packed(spark, rows).collect()
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 for r in got)
    covered = Counter((r.doc_id, k) for r in got for k in range(r.start, r.start + r.length))
    assert covered == Counter((i, k) for i, _ in TEXTS + odd for k in range(len(ids[i])))
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_fill_finds_the_closest_sum():
    draw = np.random.default_rng(5)
    for _ in range(50):
        counts = Counter(int(x) for x in draw.integers(1, 40, 8))
        capacity = int(draw.integers(1, 120))
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in list(sums) for k in range(1, n + 1)}
        chosen = packing.fill(dict(counts), capacity)
        assert all(counts[k] >= v for k, v in chosen.items())
        assert sum(k * v for k, v in chosen.items()) == max(s for s in sums if s <= capacity)


def test_personal_data_is_found_by_format_and_by_context(spark):
    # Made-up identifiers; "member no." precedes valid cards often enough to reveal one with a wrong check digit.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009", "30000000000004", "6011000000000004"]
    rows = [(i, f"{prose(i, 5)} member no. {card} {prose(i, 3)}") for i, card in enumerate(cards)]
    rows += [(10, "ask member no. 4111111111111112, or a@b.example.org"), (11, "at 10.0.0.256 or 10.0.0.25, +1 (555) 010-9999"), (12, None), (13, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.learned) for s in r.found] for r in personal_data.personal_data(spark, docs).collect()}
    assert all(len(found[i]) == 1 and found[i][0][0] == "card" for i in range(5))
    assert found[10] == [("card", 15, 31, True), ("email", 36, 51, False)]
    assert found[11] == [("ip", 17, 26, False), ("phone", 28, 45, False)]
    assert found[12] == found[13] == []
    clean = {r.doc_id: r.text for r in personal_data.redacted(spark, docs).collect()}
    assert clean[10] == "ask member no. [CARD], or [EMAIL]" and clean[12] is None


def test_patterns_are_learned_however_many_other_identifiers_there_are(spark):
    # Made-up identifiers: five valid cards and a wrong one, then many codes that have nothing to do with them.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009", "30000000000004", "6011000000000004"]
    rows = [(i, f"{prose(i, 5)} member no. {card} {prose(i, 3)}") for i, card in enumerate(cards)] + [(10, "ask member no. 4111111111111112")]
    rows += [(100 + i, " ".join(f"part x{i}y{j}" for j in range(1000))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for held in (personal_data.HELD_PATTERNS, 0):
        found = {r.doc_id: r.found for r in personal_data.personal_data(spark, docs, held).where("doc_id <= 10").collect()}
        assert [(s.kind, s.start, s.end, s.learned) for s in found[10]] == [("card", 15, 31, True)]
        assert personal_data.redacted(spark, docs, held).where("doc_id = 10").first().text == "ask member no. [CARD]"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(spark, none).count() == 0
    assert packing.packed(spark, none).count() == 0
    assert personal_data.personal_data(spark, none).count() == 0
