"""Ranked lexical search of whole documents for a stated set of queries, without an index.

All terms of the queries form one Aho-Corasick automaton. Each is guarded by a space on either side, and texts are
given to it with everything between terms turned into spaces, so a match is always a whole term. One scan counts in
how many documents each term occurs; a second scores every document for every query that shares a term with it and
keeps the best ones of its task. Queries are searched in blocks, so what tasks are sent stays bounded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows

# Terms are runs of ASCII letters and digits and of all bytes of other characters; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
TOTALS = pa.schema([("term", pa.int32()), ("documents", pa.int64()), ("terms", pa.int64())])
FOUND = pa.schema([("item", pa.int64()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
ANY_TERM = -1


def normalized(text: str | None) -> bytes:
    """The text's UTF-8 bytes with everything but terms as spaces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)


class Queries:
    """A block of queries: their ids, their distinct terms, and how often each query holds each term."""

    def __init__(self, first: int, rows: list[tuple[int | None, Counter]]):
        self.first, self.item_ids = first, [item_id for item_id, _ in rows]
        self.terms = sorted({term for _, terms in rows for term in terms})
        number = {term: i for i, term in enumerate(self.terms)}
        self.repeats = np.zeros((len(self.terms), len(rows)), np.int32)
        for item, (_, terms) in enumerate(rows):
            for term, times in terms.items():
                self.repeats[number[term], item] = times

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", i)
        found.make_automaton()
        return found


def term_counts(automaton: ahocorasick.Automaton, text: bytes) -> Counter:
    """How often each of the automaton's terms occurs in a normalized text."""
    return Counter(map(itemgetter(1), automaton.iter(f" {text.decode('latin-1')} ")))


def query_blocks(items: DataFrame, entries: int) -> Iterator[Queries]:
    """Blocks of queries whose table of terms and queries has at most ``entries`` cells, or that are one query."""
    rows, terms, first = [], set(), 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        own = Counter(normalized(row["text"]).split())
        if not own:
            continue
        if rows and len(terms | own.keys()) * (len(rows) + 1) > entries:
            yield Queries(first, rows)
            rows, terms, first = [], set(), first + len(rows)
        rows.append((row["item_id"], own))
        terms |= own.keys()
    if rows:
        yield Queries(first, rows)


def document_frequencies(docs: DataFrame, queries: Queries) -> tuple[np.ndarray, int, int]:
    """Documents with each term; documents with any term at all; and the length of all documents in terms."""

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        automaton, documents, known, length = queries.automaton(), Counter(), 0, 0
        for batch in batches:
            for text in map(normalized, batch["text"]):
                n = len(text.split())
                known, length = known + (n > 0), length + n
                documents.update(term_counts(automaton, text).keys())
        yield {"term": [ANY_TERM, *documents], "documents": [known, *documents.values()], "terms": [length] + [0] * len(documents)}

    totals = map_rows(docs, ["text"], count, TOTALS).groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms"))
    frequencies, known, length = np.zeros(len(queries.terms), np.int64), 0, 0
    for row in totals.collect():  # at most one row for each term of the block
        if row["term"] == ANY_TERM:
            known, length = row["documents"], row["terms"]
        else:
            frequencies[row["term"]] = row["documents"]
    return frequencies, known, length


class Best:
    """The ``top`` highest-scoring documents of each query; of equal scores, those with the smallest doc_id."""

    def __init__(self, items: int, top: int):
        self.top, self.heaps = top, [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # what a score must reach to matter

    def add(self, doc_id: int | None, scores: np.ndarray) -> None:
        for item in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[item], (int(scores[item]), doc_id is not None, -(doc_id or 0))
            if len(heap) < self.top:
                heappush(heap, entry)
            elif entry > heap[0]:
                heapreplace(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]


def _scored(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    frequencies, known, length = document_frequencies(docs, queries)
    weights = np.array([floor(1000 * log((2 * known + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        automaton, best = queries.automaton(), Best(len(queries.item_ids), top)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], map(normalized, batch["text"]), strict=True):
                counts = term_counts(automaton, text)
                if counts:
                    terms, times = np.array([*counts]), np.array([*counts.values()])
                    norm = 25 + 75 * len(text.split()) * known // length
                    best.add(doc_id, (weights[terms] * (10**9 * times // (1000 * times + 8 * norm))) @ queries.repeats[terms].astype(np.int64))
        rows = [(queries.first + i, queries.item_ids[i], -negative if given else None, score) for i, heap in enumerate(best.heaps) for score, given, negative in heap]
        yield dict(zip(FOUND.names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {name: [] for name in FOUND.names}

    return map_rows(docs, ["doc_id", "text"], score, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, entries: int = 8_000_000) -> DataFrame:
    """The ``top`` documents for each item (item_id, text): item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A document scores, for
    every term of the item, repeats included, the term's rarity times a share that grows with its occurrences and
    falls with the document's length. Equal scores rank by ascending doc_id, nulls last; scores of 0 are left out.
    Null and empty texts have no terms: such documents are never found and such items find nothing. Repeated
    documents are each ranked; a repeated item counts once, and items that share an id but not the text are ranked
    each for itself.
    """
    found = None
    for queries in query_blocks(items, entries):
        block = _scored(docs, queries, top)
        found = block if found is None else found.unionAll(block)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
