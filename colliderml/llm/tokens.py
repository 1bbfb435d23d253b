"""Token ids of whole texts, encoded word by word with a cache.

Byte-level and word-level BPE never merge across the point where white space follows other text. Cutting a
text there and joining the ids of the parts gives exactly the ids of the whole text, and as most words
repeat, most parts come from the cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np

# The characters that tokenizers' patterns call white space (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPANS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# White space other than single spaces and line feeds.
UNUSUAL = ["  ", " \n", "\n ", "\n\n", *"\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
SPECIAL = "<|endoftext|>"
PLAIN = re.compile("([A-Za-z]+)([.,]?)")


def spans(text: str) -> list[str]:
    """The text cut before its white space, as the keys under which ids are kept.

    A single space before a span is left out of its key, and a span that starts without one is marked by a space
    at its end; splitting at spaces is several times faster than matching a pattern.
    """
    if not text:
        return []
    if text[0] in " \n" or any(mark in text for mark in UNUSUAL):
        return [span[1:] if span[0] == " " and span[1:2] not in ("", "\n") and span[-1] != " " else span + " " for span in SPANS.findall(text)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return [first + " ", *rest]


def span_text(key: str) -> str:
    """The text that a key of :func:`spans` stands for."""
    return key[:-1] if key.endswith(" ") else key if key.startswith("\n") else " " + key


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, just as the tokenizer encodes each text on its own."""

    def __init__(self, path: str, cache_size: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SPECIAL)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.all_marked = all(token.startswith("<") for token in self.special)
        tokens = [token for token, _ in sorted(self.tokenizer.get_vocab().items(), key=itemgetter(1))]
        self.first, self.last = (np.array([*map(test, tokens)]) for test in (lambda token: token.startswith("Ġ"), lambda token: token.endswith("</w>")))
        self.marks = dict(zip(["", ".", ","], self._whole(["", ".", ","]), strict=True))
        self.cache_size = cache_size
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes. New spans of all texts are encoded in one call."""
        keys = [None if self._has_special(text) else spans(text) for text in texts]
        found = [own and [*map(self.cache.get, own)] for own in keys]
        new = [*dict.fromkeys(key for own, ids in zip(keys, found, strict=True) if own and None in ids for key, known in zip(own, ids, strict=True) if known is None)]
        fresh = self._encode_new(new) if new else {}
        if len(self.cache) < self.cache_size:  # a full cache holds the frequent spans; the others are encoded anew
            self.cache.update(fresh)
        return [
            self._whole([text])[0] if own is None else b"".join([fresh[key] if known is None else known for key, known in zip(own, ids, strict=True)] if None in ids else ids)
            for text, own, ids in zip(texts, keys, found, strict=True)
        ]

    def count(self, text: str) -> int:
        """The number of ids of a text."""
        found = [None] if self._has_special(text) else [*map(self.cache.get, spans(text))]
        return (len(self.encode([text])[0]) if None in found else sum(map(len, found))) // 4

    def _has_special(self, text: str) -> bool:
        """Whether a text may hold a special token, which can reach over white space."""
        if self.all_marked and "<" not in text:
            return False
        lower = text.lower()
        return any(token in lower for token in self.special)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, keys: list[str]) -> dict[str, bytes]:
        """The ids of new spans. Plain words, which most are, are encoded as one running text without their full stop or comma."""
        plain = {key: match.groups() for key in keys if (match := PLAIN.fullmatch(key))}
        stems = [*dict.fromkeys(stem for stem, _ in plain.values())]
        ids = np.frombuffer(self._whole([" " + " ".join(stems)])[0], "<u4")
        # A word's first id holds its space, or its last id marks its end.
        starts = np.flatnonzero(np.append(True, self.last[ids[:-1]]) if self.last.any() else self.first[ids])
        found = {}
        if len(starts) == len(stems) > 0:
            cuts, joined = [*(4 * starts).tolist(), 4 * len(ids)], ids.tobytes()
            known = {stem: joined[start:end] for stem, start, end in zip(stems, cuts, cuts[1:], strict=False)}
            found = {key: known[stem] + self.marks[mark] for key, (stem, mark) in plain.items()}
        others = [key for key in keys if key not in found]
        return found | dict(zip(others, self._encode_all([span_text(key) for key in others]), strict=True)) if others else found

    def _encode_all(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. One call for all, with a special token between them, costs half of one call for each."""
        if self.separator is None:
            return self._whole(parts)
        ids = np.array(self.tokenizer.encode_batch_fast([SPECIAL.join(parts)], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * np.flatnonzero(ids == self.separator)).tolist()
        joined = ids.tobytes()
        return [joined[start:end] for start, end in zip([0, *(cut + 4 for cut in cuts)], [*cuts, len(joined)], strict=True)]


def encoded_documents(batches: Iterator[dict], path: str, end_id: int, group_chars: int = 1_000_000) -> Iterator[tuple[int | None, bytes]]:
    """Each document's doc_id and ids with ``end_id`` after them, encoded about ``group_chars`` characters at a time."""
    encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            doc_ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= group_chars:
                yield from zip(doc_ids, (ids + end for ids in encode(texts)), strict=True)
                doc_ids, texts, size = [], [], 0
    yield from zip(doc_ids, (ids + end for ids in encode(texts)), strict=True)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so its cache outlives a task."""
    return Encoder(path)
