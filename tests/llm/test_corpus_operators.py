"""Operators over whole corpora, against brute force on small documents with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from colliderml.llm.decontamination import find_leaks, remove_leaked_documents
from colliderml.llm.line_dedup import remove_repeated_lines
from colliderml.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from colliderml.llm.packing import pack_documents
from colliderml.llm.records import read_in_order, write_token_records
from colliderml.llm.repeated_passages import remove_repeated_passages
from colliderml.llm.tokens import Encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, place string, size bigint"  # extra columns with names that operators use


def corpus() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "two words"]
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(20, 120))
        if i % 3 == 0:
            words[10:10] = passage[: rng.randint(30, 60)]
        if i % 5 == 0 and texts[-1]:
            words = texts[-1].split()
            words[rng.randrange(len(words))] = "changed"
        texts.append("".join(w + rng.choices([" ", "\n"], [12, 1])[0] for w in words))
    texts += [texts[8], texts[9]]
    return [(i, text, "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_places_every_token_once(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = {i: e + bytes(4) for (i, *_), e in zip(rows, Encoder(path).encode([t or "" for _, t, *_ in rows]), strict=True)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, path, tiers=(64, 128, 256), step_tokens=512).collect():
        pieces[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {i: b"".join(part for _, part in sorted(found)) for i, found in pieces.items()} == ids
    lengths = []
    for found in sequences.values():
        assert [offset for offset, _ in sorted(found)] == [sum(n for _, n in sorted(found)[:i]) for i in range(len(found))]
        lengths.append(sum(n for _, n in found))
    assert sum(n not in (64, 128, 256) for n in lengths) <= 3  # one for each partition


def test_token_records_round_trip(spark, docs, rows, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    write_token_records(docs, f"{scratch}/records", path, end_id=1)
    start, expected = 0, []
    for (i, *_), ids in zip(rows, Encoder(path).encode([t or "" for _, t, *_ in rows]), strict=True):
        ids += np.array([1], "<u4").tobytes()
        expected.append((i, start, ids))
        start += len(ids) // 4
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in read_in_order(spark, f"{scratch}/records").collect()) == expected


def test_repeated_passages_go_everywhere(docs, rows):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert any(gone for _, gone, _ in expected.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()} == expected


def test_near_duplicates_equal_brute_force_components(docs, rows):
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, text, *_ in rows for w in [WORD.findall((text or "").lower())]}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert links
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 3, 0.85).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}
    kept = drop_near_duplicates(docs.unionAll(docs.where("doc_id = 8")), 3, 0.85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if label[i] == i)


def test_later_similar_lines_go(docs, rows):
    seen, expected = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(WORD.findall(line))
            known = any(10 * len(words & s) >= 9 * len(words | s) for s in seen)
            if words:
                seen.append(words)
            if not known:
                kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_repeated_lines_of_few_words_go(spark):
    texts = ["Read more\n\nla la la la la la\na b c d e f g h i", "Read more\n\nnew\nla la la la la la", "Read\na b c d e f g h i j\na b c d e f g h"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {0: texts[0], 1: "\nnew", 2: "Read\na b c d e f g h"}


def test_leaks_are_found_and_removed(spark, docs, rows):
    item = rows[20][1]
    items = spark.createDataFrame([(7, item.upper()), (8, None), (9, "short"), (None, item)], "item_id bigint, text string")
    leaks = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert (20, 7) in leaks and all(i == 7 for _, i in leaks)
    assert {r.doc_id for r in remove_leaked_documents(docs, items).collect()} == {i for i, *_ in rows} - {d for d, _ in leaks}
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_and_items_without_id_are_searched(spark):
    # Made-up questions and texts.
    docs = spark.createDataFrame([(0, "Q: What is 7 x 8? A: 56"), (1, "somewhat is 7 x 8"), (2, "what is 7 x 9"), (3, "Who wrote it?"), (4, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "What is 7 x 8?"), (None, "who wrote it"), (3, "?!")], "item_id bigint, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(0, 1, 0, 0)]
    assert {r.doc_id for r in remove_leaked_documents(docs, items).collect()} == {1, 2, 4}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for function in (remove_repeated_passages, near_duplicate_groups, remove_repeated_lines):
        assert function(none).count() == 0
    assert pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
