"""Removing passages that occur more than once, found with difference-cover anchors.

A difference cover is a set of places modulo a period such that any two places in two texts, moved on by the same
few words, both fall on the cover. So hashing short windows at cover places alone, a quarter of all places, is
enough: wherever a long passage repeats, both occurrences have an equal anchor at the same place within it.
Repeated anchors are then extended: the full windows around them are hashed, and those that repeat are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows
from colliderml.sources.storage import work_dir

PERIOD = 21
COVER = (3, 6, 7, 12, 14)  # every difference modulo 21 is that of two of these
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ANCHORS = pa.schema([("anchor", pa.int64()), ("doc_key", pa.int64()), ("place", pa.int32())])
WINDOWS = pa.schema([("high", pa.int64()), ("low", pa.int16()), ("doc_key", pa.int64()), ("place", pa.int32())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, from the power 0."""
    factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def window_hashes(hashes: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, by one running sum."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    ups, downs = _powers(base, 1 << max(16, n.bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * downs[:n], dtype=np.uint64)])
    found = (sums[width:] - sums[:-width]) * ups[: n - width + 1]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(base)
    return found ^ (found >> np.uint64(29))


def _columns(parts: list[tuple], schema: pa.Schema) -> dict:
    """One dict of columns out of (hashes, ..., doc_key, places) per document, with repeats inside the batch settled.

    The place of a hash that occurs twice in the batch is stored as its complement: it is known to repeat. Only the
    first such row keeps the hash, for other batches to meet; the rest get one of their own. So a passage that a
    large part of all documents share has one row per batch in its group, not one per document.
    """
    if not parts:
        return {name: [] for name in schema.names}
    *hashes, keys, places = zip(*parts, strict=True)
    keys = np.repeat(np.array(keys, np.int64), [len(p) for p in places])
    places = np.concatenate(places).astype(np.int32)
    hashes = [np.concatenate(h) for h in hashes]
    order = np.lexsort(hashes[::-1])
    same = np.ones(max(0, len(order) - 1), bool)
    for h in hashes:
        same &= h[order[1:]] == h[order[:-1]]
    later = order[1:][same]
    places[later] = ~places[later]
    first = order[:-1][same]
    first = first[places[first] >= 0]
    places[first] = ~places[first]
    hashes[0][later] = keys[later] + later
    return dict(zip(schema.names, [*hashes, keys, places], strict=True))


def _anchors(width: int):
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["doc_key"], batch["text"], strict=True):
                found = window_hashes(word_hashes(text), width)
                places = np.add.outer(np.arange(0, len(found), PERIOD), COVER).ravel()
                places = places[places < len(found)]
                # 48 bits: a chance collision only adds a window to look at.
                parts.append(((found[places] >> np.uint64(16)).astype(np.int64), key, places))
            yield _columns(parts, ANCHORS)

    return run


def _windows(window: int):
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            parts = []
            for key, text, anchors in zip(batch["doc_key"], batch["text"], batch["places"], strict=True):
                hashes = word_hashes(text)
                near = np.zeros(len(hashes) + 1, np.int64)
                anchors = np.unique(anchors)
                np.add.at(near, np.maximum(0, anchors - PERIOD + 1), 1)
                np.add.at(near, anchors + 1, -1)
                places = np.flatnonzero(np.cumsum(near)[: max(0, len(hashes) - window + 1)])
                high, low = (window_hashes(hashes, window, base)[places] for base in BASES)
                parts.append((high.view(np.int64), (low >> np.uint64(48)).astype(np.uint16).view(np.int16), key, places))
            yield _columns(parts, WINDOWS)

    return run


def _remover(window: int):
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in KEPT.names}
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept, at = [], 0
                for place in sorted(places or ()):
                    kept += words[at:place]
                    at = max(at, place + window)
                kept += words[at:]
                row = (doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace"))
                for values, value in zip(out.values(), row, strict=True):
                    values.append(value)
            yield out

    return run


def _repeated(rows: DataFrame, hashes: list[str]) -> DataFrame:
    """Per document, the places whose hashes occur more than once. Each row is shuffled once."""
    counted = rows.withColumn("times", F.count("*").over(Window.partitionBy(*hashes))).where("times > 1 OR place < 0")
    return counted.groupBy("doc_key").agg(F.collect_list(F.expr("IF(place < 0, ~place, place)")).alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts anywhere else.

    Words are split at spaces and at tabs to carriage returns. Repeats are judged on the texts as given, all
    occurrences go, and a repeat may lie in the same text. Returns doc_id, n_words, n_removed and the kept words
    joined by single spaces. Null texts have no words; repeated rows repeat each other's passages.
    """
    if window < PERIOD + 4:
        raise ValueError(f"a window needs at least {PERIOD + 4} words")
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    folder = work_dir(spark, "repeated-passages")
    anchors = map_rows(keyed, ["doc_key", "text"], _anchors(window - PERIOD + 1), ANCHORS)
    _repeated(anchors, ["anchor"]).write.parquet(f"{folder}/anchors")
    hits = spark.read.schema("doc_key bigint, places array<int>").parquet(f"{folder}/anchors")
    # Both joins read the same columns of the documents, so Spark shuffles the texts once for both.
    columns = ["doc_id", "text", "doc_key", "places"]
    windows = map_rows(keyed.join(hits, "doc_key"), columns, _windows(window), WINDOWS)
    return map_rows(keyed.join(_repeated(windows, ["high", "low"]), "doc_key", "left"), columns, _remover(window), KEPT)
