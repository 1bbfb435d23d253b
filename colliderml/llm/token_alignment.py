"""Aligning two tokenizers over a corpus: which ids of one end where ids of the other end, and how often.

Both tokenizers cut a text into pieces of bytes. Where both end a token, the text is cut into groups, and the two
tokens that end there are linked. How often a pair of ids is linked is counted over the whole corpus by external
sorting: tasks spill records of (pair, document, links), dealt out by the second tokenizer's id, as sorted zstd
runs; a heap merges the runs of a share and adds up each pair; as all pairs of one id follow each other there, its
most frequent partner is known when the id ends. The counts then stream past the spilled records once more, which
gives each document its links' counts. A pair that occurs everywhere is one entry per run, so none is hot.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import merge
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows
from colliderml.sources.storage import work_dir

# A single space before other text starts a token in both kinds of vocabulary.
CUT = re.compile(r"(?<! ) (?=\S)")
DOC_BITS = 23  # of a document's number in its chunk
ID_BITS = 20  # of a token id; a pair is the second tokenizer's id, then the first's
DOCUMENTS = -1  # in place of a share: the row that describes the documents of a chunk
NO_GROUPS = bytes(32)
SPILLED = pa.schema([
    ("share", pa.int32()), ("chunk", pa.int64()),
    ("pairs", pa.binary()), ("links", pa.binary()), ("spread", pa.binary()), ("docs", pa.binary()), ("times", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("figures", pa.list_(pa.int64())), ("digests", pa.binary()),
])
COUNTED = pa.schema([("share", pa.int32()), ("chunk", pa.int64()), ("pairs", pa.binary()), ("links", pa.binary())])
ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string()),
])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64()), ("best", pa.bool_())])
GROUPS = pa.schema([("doc_id", pa.int64()), ("groups", pa.string())])


def _packed(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def cut(text: str) -> list[str]:
    """Parts of ``" " + text``, each without its first space, that both tokenizers encode on their own."""
    first, *rest = CUT.split(" " + text)
    return [first[1:], *rest] if first else rest


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts part by part and keeps what it found, as most parts repeat."""

    def __init__(self, byte_level: str, pieces: str, cache_size: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=pieces)
        alphabet = byte_alphabet()
        tokens = sorted(self.a.get_vocab().items(), key=itemgetter(1))
        self.a_bytes = [bytes(alphabet.get(c, 0) for c in token) for token, _ in tokens]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes))
        # What a token adds to a text of groups: within its group or last in it, and for b last in a part.
        self.written = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;\n"]
        self.cache_size = cache_size
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # null where a tokenizer changed the text
        self.n_a, self.n_b = array("q"), array("q")
        self.pairs, self.starts = array("q"), array("q", [0])

    def parts(self, text: str) -> list[int]:
        """The number of each part of a text, under which its groups and pairs are kept."""
        keys = cut(text)
        numbers = [*map(self.known.get, keys)]
        if None in numbers:
            new = [*dict.fromkeys(key for key, number in zip(keys, numbers, strict=True) if number is None)]
            plain = [key for key in new if key and not key[0].isspace() and key[-1] != " "]
            if plain and self._learn_joined(plain):
                new = [key for key in new if key not in self.known]
            if new:
                self._learn_each(new)
            numbers = [*map(self.known.__getitem__, keys)]
        return numbers

    def _learn_joined(self, keys: list[str]) -> bool:
        """Encode new parts as one text, which costs far less; False if a tokenizer changed it."""
        joined = " ".join(keys)
        text = (" " + joined).encode("utf-8", "surrogatepass")
        a, b = self.a.encode_batch_fast([" " + joined], add_special_tokens=False)[0].ids, self.b.encode(joined)
        if not b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b)):
            return False
        ends = np.cumsum([len(key) + 1 for key in keys] if joined.isascii() else [len(key.encode("utf-8", "surrogatepass")) + 1 for key in keys])
        a, b = np.array(a), np.array(b)
        n_a, n_b = (np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends) + 1, prepend=0) for sizes, ids in ((self.a_sizes, a), (self.b_sizes, b)))
        self._keep(keys, self._align(a, b, n_b), n_a, n_b)
        return True

    def _learn_each(self, keys: list[str]) -> None:
        """Encode new parts one by one."""
        a_lists = [part.ids for part in self.a.encode_batch_fast([" " + key for key in keys], add_special_tokens=False)]
        b_lists = self.b.encode(keys, num_threads=1)
        for key, a, b in zip(keys, a_lists, b_lists, strict=True):
            same = b"".join(map(self.a_bytes.__getitem__, a)) == (" " + key).encode("utf-8", "surrogatepass") == b"".join(map(self.b_bytes.__getitem__, b))
            self._keep([key], self._align(np.array(a), np.array(b), np.array([len(b)])) if same else [(None, 0)], np.array([len(a)]), np.array([len(b)]))

    def _keep(self, keys: list[str], found: list[tuple[str | None, int]], n_a: np.ndarray, n_b: np.ndarray) -> None:
        self.known.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys)), strict=True))
        self.n_a.extend(n_a.tolist())
        self.n_b.extend(n_b.tolist())
        for groups, links in found:
            self.groups.append(groups)
            self.starts.append(self.starts[-1] + links)

    def _align(self, a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> list[tuple[str, int]]:
        """The groups of parts with ``n_b`` ids of the second tokenizer each, and their number of links."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        beside = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[beside] == a_ends
        b_last = np.zeros(len(b), np.int64)
        b_last[beside[a_last]] = 1
        self.pairs.extend((b[b_last > 0] << ID_BITS | a[a_last]).tolist())
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        ends = np.cumsum(n_b) - 1
        links = np.diff(b_group[ends] + 1, prepend=0).tolist()
        b_last[ends] = 2
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        codes = np.concatenate([2 * a + a_last, 2 * len(self.a_bytes) + 3 * b + b_last])[order]
        groups = "".join(map(self.written.__getitem__, codes.tolist())).split("\n")[:-1]
        return [*zip(groups, links, strict=True)]

    def text_groups(self, parts: list[int]) -> str | None:
        """The groups of a text as ``a1,a2|b1;a3|b2,b3``; null where a tokenizer changed the text."""
        found = [self.groups[part] for part in parts]
        return None if None in found else ";".join(found)


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per worker process, so its cache outlives a task."""
    return Aligner(byte_level, pieces)


class Chunk:
    """Documents whose links are sorted and spilled together."""

    def __init__(self) -> None:
        self.doc_ids, self.figures, self.digests, self.parts, self.size = [], [], [], [], 0

    def add(self, doc_id: int | None, text: str | None, words: Aligner) -> None:
        parts = words.parts(text) if text else []
        groups = words.text_groups(parts) if parts else None
        parts = np.array(parts if groups else [], np.int64)
        self.doc_ids.append(doc_id)
        self.digests.append(sha256(groups.encode()).digest() if groups else NO_GROUPS)
        self.parts.append(parts)
        self.size += len(parts)

    def rows(self, chunk: int, shares: int, words: Aligner) -> dict:
        """The chunk's sorted runs, one for each share of the ids, and a row that describes its documents."""
        out: dict[str, list] = {name: [] for name in SPILLED.names}

        def row(**values) -> None:
            for name, column in out.items():
                column.append(values.get(name))

        parts = np.concatenate(self.parts) if self.parts else np.zeros(0, np.int64)
        doc = np.repeat(np.arange(len(self.parts)), [len(p) for p in self.parts])
        starts, pairs = np.array(words.starts), np.array(words.pairs, np.int64)
        links = starts[parts + 1] - starts[parts]
        figures = np.zeros((len(self.parts), 3), np.int64)
        for column, values in enumerate((np.array(words.n_a, np.int64)[parts], np.array(words.n_b, np.int64)[parts], links)):
            np.add.at(figures[:, column], doc, values)
        row(share=DOCUMENTS, chunk=chunk, doc_ids=self.doc_ids, figures=figures.ravel(), digests=b"".join(self.digests))

        places = np.arange(links.sum()) + np.repeat(starts[parts] - np.cumsum(links) + links, links)
        records = pairs[places] << DOC_BITS | np.repeat(doc, links)
        records.sort()
        firsts = np.flatnonzero(np.diff(records, prepend=-1))
        times, records = np.diff(firsts, append=len(records)), records[firsts]
        doc, of_pair = records & ((1 << DOC_BITS) - 1), records >> DOC_BITS
        firsts = np.flatnonzero(np.diff(of_pair, prepend=-1))
        found, spread = of_pair[firsts], np.diff(firsts, append=len(records))
        pair_links = np.add.reduceat(times, firsts) if len(firsts) else times
        share, record_share = ((pair >> ID_BITS) % shares for pair in (found, of_pair))
        for s in np.unique(share).tolist():
            own, records = share == s, record_share == s
            row(
                share=s, chunk=chunk, pairs=_packed(found[own], "<i8"), links=_packed(pair_links[own], "<i8"),
                spread=_packed(spread[own], "<u4"), docs=_packed(doc[records], "<u4"), times=_packed(times[records], "<u4"),
            )
        return out


def spill(docs: DataFrame, byte_level: str, pieces: str, shares: int, chunk_parts: int) -> DataFrame:
    """Align all documents; their records as sorted runs, and a row of document figures for each chunk."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        words, number, chunk = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32, Chunk()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunk.add(doc_id, text, words)
                if chunk.size >= chunk_parts or len(chunk.doc_ids) >> DOC_BITS or len(words.known) > words.cache_size:
                    yield chunk.rows(number, shares, words)
                    number, chunk = number + 1, Chunk()
                    if len(words.known) > words.cache_size:
                        words.clear()
        if chunk.doc_ids:
            yield chunk.rows(number, shares, words)

    return map_rows(docs, ["doc_id", "text"], run, SPILLED)


def merge_runs(runs: Iterator[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of pairs and their added links out of many."""
    entries = merge(*(zip(_unpacked(pairs, "<i8").tolist(), _unpacked(links, "<i8").tolist(), strict=True) for pairs, links in runs))
    pairs, links = array("q"), array("q")
    for pair, same in groupby(entries, key=itemgetter(0)):
        pairs.append(pair)
        links.append(sum(map(itemgetter(1), same)))
    return np.array(pairs, np.int64), np.array(links, np.int64)


def count_pairs(spilled: DataFrame, folder: str, fan_in: int = 256) -> DataFrame:
    """One run for each share with the links of every pair, merged ``fan_in`` runs at a time."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.values(), strict=True))
        for (share, group), members in groupby(rows, key=itemgetter(0, 1)):
            pairs, links = merge_runs(member[2:] for member in members)
            yield {"share": [share], "chunk": [group], "pairs": [_packed(pairs, "<i8")], "links": [_packed(links, "<i8")]}

    runs = spilled.where(F.col("share") >= 0).select("share", "chunk", "pairs", "links")
    left, level = spilled.where(F.col("share") == DOCUMENTS).count(), 0
    while True:
        left = ceil(left / fan_in)
        grouped = runs.withColumn("chunk", F.pmod(F.xxhash64("chunk"), F.lit(max(1, left))))
        dealt = grouped.repartition("share", "chunk").sortWithinPartitions("share", "chunk")
        map_rows(dealt, COUNTED.names, run, COUNTED).write.parquet(f"{folder}/merged-{level}")
        runs = spilled.sparkSession.read.schema(grouped.select(*COUNTED.names).schema).parquet(f"{folder}/merged-{level}")
        if left <= 1:
            return runs
        level += 1


def most_frequent(pairs: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Whether each pair of a sorted run has the most links of all pairs with its second id."""
    if not len(pairs):
        return np.zeros(0, bool)
    second = pairs >> ID_BITS
    starts = np.flatnonzero(np.append(True, second[1:] != second[:-1]))
    return links == np.repeat(np.maximum.reduceat(links, starts), np.diff(np.append(starts, len(pairs))))


def _streamed_back(spilled: DataFrame, counted: DataFrame, group: int) -> DataFrame:
    """Every document with its figures: the counts pass the records of ``group`` chunks at a time."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        rows = (dict(zip(batch, values, strict=True)) for batch in batches for values in zip(*batch.values(), strict=True))
        for _, members in groupby(rows, key=itemgetter("task")):
            described, totals, table = {}, {}, None
            for row in members:
                if row["share"] == DOCUMENTS:
                    described[row["chunk"]] = row
                    totals[row["chunk"]] = np.zeros((2, len(row["doc_ids"])), np.int64)
                elif row["docs"] is None:
                    pairs, links = _unpacked(row["pairs"], "<i8"), _unpacked(row["links"], "<i8")
                    table = pairs, links, most_frequent(pairs, links)
                else:
                    places = np.repeat(np.searchsorted(table[0], _unpacked(row["pairs"], "<i8")), _unpacked(row["spread"], "<u4"))
                    docs, times = _unpacked(row["docs"], "<u4"), _unpacked(row["times"], "<u4").astype(np.int64)
                    np.add.at(totals[row["chunk"]][0], docs, table[2][places] * times)
                    np.add.at(totals[row["chunk"]][1], docs, table[1][places] * times)
            for chunk, row in described.items():
                n_a, n_b, n_groups = np.array(row["figures"], np.int64).reshape(-1, 3).T
                digests = [row["digests"][i : i + 32] for i in range(0, len(row["digests"]), 32)]
                yield dict(zip(ALIGNED.names, (
                    row["doc_ids"], n_a, n_b, n_groups, n_groups, *totals[chunk], ["" if d == NO_GROUPS else d.hex() for d in digests],
                ), strict=True))

    tasks = ceil(spilled.where(F.col("share") == DOCUMENTS).count() / group)
    records = spilled.select(F.pmod(F.xxhash64("chunk"), F.lit(max(1, tasks))).cast("int").alias("task"), *SPILLED.names)
    counts = counted.select(F.explode(F.sequence(F.lit(0), F.lit(max(1, tasks) - 1))).alias("task"), "share", "pairs", "links")
    both = records.unionByName(counts, allowMissingColumns=True)
    dealt = both.repartition("task").sortWithinPartitions("task", "share", F.col("docs").isNotNull())
    return map_rows(dealt, ["task", *SPILLED.names], run, ALIGNED)


def align_corpus(docs: DataFrame, byte_level: str, pieces: str, shares: int = 16, chunk_parts: int = 2_000_000) -> DataFrame:
    """Align a byte-level tokenizer (a) with a sentence-piece one (b) over all documents; a row for each.

    ``" " + text`` is encoded. Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to the most
    frequent partner of their b id in the corpus, ties included), count_sum (how often the pairs linked here are linked in the corpus,
    added up) and groups_sha256 (digest of the document's :func:`token_groups`). Null and empty texts, and texts that
    a tokenizer does not give back byte for byte, have zeros and an empty digest. Repeated rows count as often as
    they occur. ``chunk_parts`` words are sorted at a time, and at least one document.
    """
    folder = work_dir(docs.sparkSession, "token-alignment")
    spilled = spill(docs, byte_level, pieces, shares, chunk_parts)
    spilled.write.parquet(f"{folder}/spilled")
    spilled = docs.sparkSession.read.schema(spilled.schema).parquet(f"{folder}/spilled")
    return _streamed_back(spilled, count_pairs(spilled, folder), group=4)


def pair_table(docs: DataFrame, byte_level: str, pieces: str, shares: int = 16, chunk_parts: int = 2_000_000) -> DataFrame:
    """Every linked pair of ids: a, b, links in the corpus, and whether it is the most frequent one of its b."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for packed_pairs, packed_links in zip(batch["pairs"], batch["links"], strict=True):
                pairs, links = _unpacked(packed_pairs, "<i8"), _unpacked(packed_links, "<i8")
                yield {"a": pairs & ((1 << ID_BITS) - 1), "b": pairs >> ID_BITS, "links": links, "best": most_frequent(pairs, links)}

    folder = work_dir(docs.sparkSession, "token-pairs")
    spilled = spill(docs, byte_level, pieces, shares, chunk_parts)
    spilled.write.parquet(f"{folder}/spilled")
    spilled = docs.sparkSession.read.schema(spilled.schema).parquet(f"{folder}/spilled")
    return map_rows(count_pairs(spilled, folder), ["pairs", "links"], run, PAIRS)


def token_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers between points where both end a token.

    Null for null and empty texts and where a tokenizer does not give the text back byte for byte.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        words = aligner(byte_level, pieces)
        for batch in batches:
            groups = []
            for text in batch["text"]:
                if len(words.known) > words.cache_size:
                    words.clear()
                groups.append(words.text_groups(words.parts(text)) if text else None)
            yield {"doc_id": batch["doc_id"], "groups": groups}

    return map_rows(docs, ["doc_id", "text"], run, GROUPS)
