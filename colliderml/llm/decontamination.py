"""Finding test items inside documents, small edits included.

An item that occurs in a document with at most k edits, cut into k + 1 pieces, has at least one piece there
unchanged. One pass over the document finds all exact pieces of all items (Aho-Corasick). Where the text around a
hit shares enough five-character strings with the item, Myers' bit-parallel algorithm computes the item's edit
distance to the best-matching stretch of that text. Short items are searched as whole words without edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows

BREAKS = re.compile(r"[\W_]+")
GRAM = 5
LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64()), ("error_budget", pa.int64())])


def grams(text: str) -> list[str]:
    return [text[i : i + GRAM] for i in range(len(text) - GRAM + 1)]


def normalized(text: str | None) -> str:
    """Lower case, with every run of characters other than letters and digits as one space."""
    return BREAKS.sub(" ", (text or "").lower()).strip()


def substring_distance(pattern: str, text: str) -> int:
    """The least edit distance between the pattern and any stretch of the text (Myers, one big integer a column)."""
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = distance
    for char in text:
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & last:
            distance += 1
        elif left & last:
            distance -= 1
            best = min(best, distance)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


class ItemFinder:
    """Finds (item number, distance) of every item in a text; items under ``min_chars`` only unchanged, as whole words."""

    def __init__(self, items: list[str], error_rate: float, min_chars: int = 0):
        import ahocorasick

        self.items, self.min_chars = items, min_chars
        self.budgets = [int(len(item) * error_rate) if len(item) >= min_chars else 0 for item in items]
        self.grams = [frozenset(grams(item)) for item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (item, errors) in enumerate(zip(items, self.budgets, strict=True)):
            cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(item[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        out = {}
        stretches: dict[int, list[list[int]]] = {}
        for at, where in self.pieces.iter(text):
            for number, end in where:
                if len(self.items[number]) < self.min_chars:  # one piece, the whole item
                    if text[at - end : at - end + 1] in ("", " ") and text[at + 1 : at + 2] in ("", " "):
                        out[number] = 0
                    continue
                errors = self.budgets[number]
                start = max(0, at + 1 - end - errors)
                stop = at + 1 - end + len(self.items[number]) + errors
                found = stretches.setdefault(number, [])
                if found and start <= found[-1][1]:  # hits come in text order, so stretches of one item can be joined
                    found[-1][0], found[-1][1] = min(found[-1][0], start), max(found[-1][1], stop)
                else:
                    found.append([start, stop])
        for number, found in stretches.items():
            distances = [substring_distance(self.items[number], text[start:stop]) for start, stop in found if self._may_match(number, text[start:stop])]
            if distances and min(distances) <= self.budgets[number]:
                out[number] = min(distances)
        return out

    def _may_match(self, number: int, text: str) -> bool:
        """An edit changes at most GRAM of the item's strings of GRAM characters; the others must be in the text."""
        wanted = self.grams[number]
        return len(wanted.intersection(grams(text))) >= len(wanted) - GRAM * self.budgets[number]


def item_blocks(items: DataFrame, block_chars: int) -> list[list[tuple[int, str]]]:
    """Normalized items in blocks of bounded size, each fetched on its own."""
    usable = items.where("text is not null").select("item_id", "text")
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    out = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # about block_chars characters
        out.append(sorted({(row.item_id, text) for row in rows if (text := normalized(row.text))}))
    return [block for block in out if block]


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_chars: int = 40, block_chars: int = 20_000_000) -> DataFrame:
    """One row per document and test item that occurs in it with at most ``error_rate`` edits per character.

    Texts are compared in lower case and without punctuation. Items of fewer than ``min_chars`` characters
    must occur unchanged and as whole words, as a few edits turn them into other text. Items without an id, or
    without a letter or digit, are left out. A large set of items is searched in blocks of ``block_chars``
    characters, one pass over the documents for each. Null texts hold nothing; each copy of a repeated document
    has rows of its own.
    """
    found = None
    for block in item_blocks(items.where("item_id is not null"), block_chars):
        part = map_rows(docs, ["doc_id", "text"], _searcher(block, error_rate, min_chars), LEAKS)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, distance bigint, error_budget bigint")
    return found


def _searcher(block: list[tuple[int, str]], error_rate: float, min_chars: int):
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        finder = ItemFinder([text for _, text in block], error_rate, min_chars)
        for batch in batches:
            rows = [
                (doc_id, block[number][0], distance, finder.budgets[number])
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for number, distance in finder.find(normalized(text)).items()
            ]
            yield {name: [row[i] for row in rows] for i, name in enumerate(LEAKS.names)}

    return run


def remove_leaked_documents(docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_chars: int = 40, block_chars: int = 20_000_000) -> DataFrame:
    """The documents that hold no item by the rules of :func:`find_leaks`, with all their columns; items need no id here."""
    for block in item_blocks(items.select(F.lit(0).alias("item_id"), "text"), block_chars):
        docs = docs.mapInArrow(_cleaner([text for _, text in block], error_rate, min_chars), docs.schema)
    return docs


def _cleaner(texts: list[str], error_rate: float, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(texts, error_rate, min_chars)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([not finder.find(normalized(text)) for text in column], pa.bool_()))

    return run
