"""Token counts that follow edits without encoding whole documents again.

Each document has a segment tree over its words: a leaf covers some consecutive words with their white space,
and every node holds the characters and tokens below it. An edit encodes only the leaves that it touches, plus
a neighbour where the edit joined or split a word at the leaf's edge, and updates the sums on the way up.
A tree is stored as two arrays in heap order (root at 1, children of i at 2i and 2i + 1), beside its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from colliderml.llm.arrow import map_rows
from colliderml.llm.tokens import SPACE, SPANS, Encoder, encoder

BLANK = re.compile(f"[{SPACE}]")
TREES = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("tree_chars", pa.list_(pa.int64())), ("tree_tokens", pa.list_(pa.int64()))])
RECOUNTS = pa.schema([
    ("doc_id", pa.int64()),
    ("n_edits", pa.int64()),
    ("tokens_before", pa.int64()),
    ("tokens_after", pa.int64()),
    ("chars_after", pa.int64()),
    ("chars_encoded", pa.int64()),
])
# What personal data looks like, and what stands in its place.
PERSONAL_DATA = [
    (re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.])"), "<address>"),
    (re.compile(r"(?<!\w)\+?\(?\d(?:[ ().-]{0,2}\d){8,14}(?!\w)"), "<phone>"),
]
Edit = tuple[int, int, str]


class TokenTree:
    """The segment tree of one text; ``chars`` and ``tokens`` are its heap-ordered sums."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2
        self.leaves, at = [], 0
        for n in chars[self.size :]:
            self.leaves.append(text[at : at + n])
            at += n

    @classmethod
    def build(cls, text: str, encode: Encoder, leaf_words: int) -> TokenTree:
        spans = SPANS.findall(text)
        parts = ["".join(spans[i : i + leaf_words]) for i in range(0, len(spans), leaf_words)] or [""]
        size = 1 << (len(parts) - 1).bit_length()
        pad = [0] * (size - len(parts))
        tree = cls(text, [0] * size + [*map(len, parts), *pad], [0] * size + [*map(encode.count, parts), *pad])
        for node in range(size - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def replace(self, start: int, end: int, new: str, encode: Encoder) -> int:
        """Put ``new`` in place of characters ``start`` to ``end``; returns how many characters were encoded."""
        first, at = self._leaf_at(start)
        last = max(first, self._leaf_at(max(start, end - 1))[0])
        old = "".join(self.leaves[first : last + 1])
        text = old[:at] + new + old[at + end - start :]
        while first and not (text and BLANK.match(text[0]) and self._ends_in_word(first - 1)):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < self.size and self.leaves[last + 1] and not (text and BLANK.match(self.leaves[last + 1][0]) and not BLANK.match(text[-1])):
            last += 1
            text += self.leaves[last]
        changed = {}
        for leaf in range(first, last + 1):
            self.leaves[leaf] = text if leaf == first else ""
            self.chars[self.size + leaf] = len(self.leaves[leaf])
            self.tokens[self.size + leaf] = encode.count(text) if leaf == first else 0
            changed[(self.size + leaf) // 2] = None
        while changed and 0 not in changed:
            for node in changed:
                self._sum(node)
            changed = dict.fromkeys(node // 2 for node in changed)
        return len(text)

    def _ends_in_word(self, leaf: int) -> bool:
        return bool(self.leaves[leaf]) and not BLANK.match(self.leaves[leaf][-1])


def separate(edits: list[Edit], length: int) -> list[Edit]:
    """Edits in text order, cut to the text; of two that overlap, the one that starts first holds."""
    kept: list[Edit] = []
    for start, end, new in sorted(edits):
        start, end = max(0, min(start, length)), max(0, min(end, length))
        if start <= end and (not kept or start >= kept[-1][1]):
            kept.append((start, end, new))
    return kept


def personal_data_edits(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses, IP addresses and phone numbers by placeholders."""
    return separate([(*m.span(), mark) for pattern, mark in PERSONAL_DATA for m in pattern.finditer(text)], len(text))


def build_token_trees(docs: DataFrame, tokenizer: str, leaf_words: int = 32) -> DataFrame:
    """Each document with its segment tree; the root, ``tree_tokens[1]``, is its token count. Null text is empty."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encode = encoder(tokenizer)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            trees = [TokenTree.build(text, encode, leaf_words) for text in texts]
            # A single leaf is its own root, so the arrays always have a place 1.
            yield {"doc_id": batch["doc_id"], "text": texts, "tree_chars": [t.chars for t in trees], "tree_tokens": [t.tokens for t in trees]}

    return map_rows(docs, ["doc_id", "text"], run, TREES)


def recount_after_edits(trees: DataFrame, tokenizer: str, find_edits=personal_data_edits) -> DataFrame:
    """Token counts before and after the edits that ``find_edits`` returns for each text, from stored trees.

    An edit is (start, end, new text) in characters of the text; see :func:`separate` for edits that overlap.
    ``chars_encoded`` tells how much text had to be encoded again.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encode = encoder(tokenizer)
        for batch in batches:
            out: dict[str, list] = {name: [] for name in RECOUNTS.names}
            for doc_id, text, chars, tokens in zip(*batch.values(), strict=True):
                tree = TokenTree(text, chars, tokens)
                before, edits = tokens[1], separate(find_edits(text), len(text))
                encoded = sum(tree.replace(*edit, encode) for edit in reversed(edits))  # from the end, so places stay right
                row = (doc_id, len(edits), before, tree.tokens[1], tree.chars[1], encoded)
                for values, value in zip(out.values(), row, strict=True):
                    values.append(value)
            yield out

    return map_rows(trees, TREES.names, run, RECOUNTS)
