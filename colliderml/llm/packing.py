"""Hierarchical packing of documents into training sequences of several lengths.

Each document is routed to the shortest context tier that holds it; one longer than the longest tier is
first cut into whole sequences. Tiers are packed from the longest down. Gaps in long sequences are filled
with whole pieces from shorter tiers, best fit first, and a last piece is cut to close the gap exactly.
Finished sequences of a tier are grouped into training steps of equal token count, sequences of like
attention cost together, so that the workers of a step take equally long.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from colliderml.llm.arrow import map_rows
from colliderml.llm.tokens import encoded_documents

PIECES = pa.schema([
    ("doc_id", pa.int64()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("sequence_length", pa.int64()),
    ("step_group", pa.int64()),
    ("ids", pa.binary()),
])


class Piece(NamedTuple):
    length: int
    order: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the rest."""
        head = self._replace(length=length, ids=self.ids[: 4 * length])
        return head, self._replace(length=self.length - length, start=self.start + length, ids=self.ids[4 * length :])


class Packer:
    """Packs the documents of one partition, a bounded number of tokens at a time."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int):
        self.tiers = sorted(tiers)
        self.step_tokens = step_tokens
        self.waiting: list[Piece] = []  # sorted by length
        self.full: dict[int, list[list[Piece]]] = {t: [] for t in self.tiers}
        self.tokens = self.order = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.order += 1
        length, longest = len(ids) // 4, self.tiers[-1]
        self.tokens += length
        for start in range(0, length, longest):
            piece = Piece(min(longest, length - start), self.order, doc_id, start, length, ids[4 * start : 4 * (start + longest)])
            if piece.length == longest:
                self.full[longest].append([piece])
            else:
                insort(self.waiting, piece)

    def pack(self) -> None:
        """Turn waiting pieces into full sequences; what cannot fill one goes on waiting."""
        self.tokens = 0
        for tier, shorter in zip(self.tiers[::-1], [*self.tiers[-2::-1], 0], strict=True):
            while self.waiting and self.waiting[-1].length > shorter:
                sequence, gap = [], tier
                while gap and self.waiting:
                    fit = bisect_right(self.waiting, gap, key=lambda piece: piece.length) - 1
                    piece = self.waiting.pop(fit if fit >= 0 else 0)
                    if piece.length > gap:
                        piece, rest = piece.cut(gap)
                        insort(self.waiting, rest)
                    sequence.append(piece)
                    gap -= piece.length
                if gap:
                    for piece in sequence:
                        insort(self.waiting, piece)
                    return
                self.full[tier].append(sequence)

    def steps(self, last: bool = False) -> Iterator[tuple[int, list[list[Piece]]]]:
        """Full sequences grouped into steps; ``last`` also returns incomplete groups and the unfilled rest."""
        for tier, sequences in self.full.items():
            size = max(1, self.step_tokens // tier)
            sequences.sort(key=lambda sequence: sum(piece.length**2 for piece in sequence))
            whole = len(sequences) if last else len(sequences) // size * size
            for i in range(0, whole, size):
                yield tier, sequences[i : min(i + size, whole)]
            del sequences[:whole]
        if last and self.waiting:
            yield self.tiers[-1], [self.waiting[::-1]]
            self.waiting = []


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, tiers: tuple[int, ...] = (256, 512, 1024), step_tokens: int = 8192, round_tokens: int = 2_000_000
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them; one row per piece of a document in a sequence.

    Every token lies in exactly one piece. Sequences have exactly a tier's length, but for one per input
    partition, which is to be padded to the longest tier. Null and empty texts are the end id alone; null and
    repeated doc_ids are documents of their own. ``ids`` holds unsigned 32-bit little-endian token ids.
    Partitions are packed on their own, without a shuffle: ``sequence_id`` and ``step_group`` start anew from
    a multiple of 2^32 in each.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        packer = Packer(tiers, step_tokens)
        base = TaskContext.get().partitionId() << 32
        sequence_id = group = base

        def rows(last: bool = False) -> dict:
            nonlocal sequence_id, group
            packer.pack()
            out: dict[str, list] = {name: [] for name in PIECES.names}
            for tier, sequences in packer.steps(last):
                for sequence in sequences:
                    offset = 0
                    for p in sequence:
                        row = (p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, tier, group, p.ids)
                        for values, value in zip(out.values(), row, strict=True):
                            values.append(value)
                        offset += p.length
                    sequence_id += 1
                group += 1
            return out

        for doc_id, ids in encoded_documents(batches, tokenizer, end_id):
            packer.add(doc_id, ids)
            if packer.tokens >= round_tokens:
                yield rows()
        yield rows(last=True)

    return map_rows(docs, ["doc_id", "text"], run, PIECES)
