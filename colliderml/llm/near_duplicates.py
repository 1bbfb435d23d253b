"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Bands of MinHash minima bring similar documents together. Of each minimum only the low bits are kept, packed into
a signature; the share of equal ones, corrected for chance collisions, estimates the similarity of candidates.
Pairs that may reach the threshold are confirmed on their full sets of shingles. Within a group of candidates only
links that join documents not yet connected are looked for, so a group of copies yields few links, and a large
group is split into blocks that tasks compare pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows
from colliderml.llm.components import connected_components
from colliderml.llm.repeated_passages import window_hashes, word_hashes
from colliderml.sources.storage import work_dir

ROWS = 7  # minima in a band
BITS = 4  # low bits kept of a minimum
MISSED = 1e-6  # chance that a pair at the threshold shares no band
SIGNED = pa.schema([("doc_id", pa.int64()), ("doc_key", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
SETS = pa.schema([("head", pa.binary()), ("left", pa.int32()), ("right", pa.int32()), ("set_id", pa.binary()), ("signature", pa.binary()), ("shingles", pa.binary())])
LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    hashes = word_hashes((text or "").translate(LOWER))
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def n_bands(similarity: float) -> int:
    return ceil(log(MISSED) / log(1 - similarity**ROWS))


def minima(shingles: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """The least value of each of ``count`` hash functions over a set."""
    rng = np.random.default_rng(seed)
    factors, shifts = rng.integers(1 << 63, size=(2, count), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (np.multiply.outer(factors, shingles[at : at + 1024]) + shifts[:, None]).min(axis=1))
    return least


def low_bits(least: np.ndarray) -> bytes:
    """Bits 32 to 32 + BITS of each minimum, one packed plane for each bit."""
    planes = (least >> np.arange(32, 32 + BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def estimates(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Estimated similarity of one signature (planes x words) to others, corrected for equal bits by chance."""
    differ = np.bitwise_count(np.bitwise_or.reduce(one ^ others, axis=1)).sum(axis=1, dtype=np.int64)
    chance = 0.5**BITS
    return (1 - differ / count - chance) / (1 - chance)


def find_links(left: list[tuple], right: list[tuple] | None, similarity: float, count: int) -> list[tuple[bytes, bytes]]:
    """Confirmed links that connect all sets linked within a block, or across two: a spanning forest of them.

    A member is (set_id, signature, shingles).
    """
    members = left + (right or [])
    signatures = np.stack([np.frombuffer(m[1], np.uint64).reshape(BITS, -1) for m in members])
    sets = [np.frombuffer(m[2], np.uint64) for m in members]
    sizes = np.array([len(s) for s in sets])
    doubt = similarity - 5 * sqrt(similarity * (1 - similarity) / count + 0.5**BITS / count)
    pairs = []
    for i in range(len(left) if right is not None else len(members) - 1):
        first = len(left) if right is not None else i + 1
        likely = estimates(signatures[i], signatures[first:], count)
        near = np.minimum(sizes[i], sizes[first:]) >= similarity * np.maximum(sizes[i], sizes[first:]) - 1e-9
        found = np.flatnonzero(near & (likely >= doubt))
        pairs.append(np.stack([likely[found], np.full(len(found), i), found + first], axis=1))
    order = np.concatenate(pairs) if pairs else np.zeros((0, 3))
    root = list(range(len(members)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, j in order[np.argsort(-order[:, 0], kind="stable"), 1:].astype(int).tolist():
        a, b = top(i), top(j)
        if a != b:
            places = np.searchsorted(sets[i], sets[j])
            common = int((sets[i][np.minimum(places, sizes[i] - 1)] == sets[j]).sum())
            if round(similarity * 10_000) * (int(sizes[i] + sizes[j]) - common) <= 10_000 * common:
                root[a] = b
                links.append((members[i][0], members[j][0]))
    return links


def sign_documents(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Each document's set size, an id of its set, band keys and b-bit signature; ids are null for empty texts."""
    bands = n_bands(similarity)
    count = ceil(bands * ROWS / 64) * 64

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        factors = np.random.default_rng(11).integers(1 << 62, size=(bands, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            out: dict[str, list] = {name: [] for name in SIGNED.names}
            for doc_id, key, text in zip(batch["doc_id"], batch["doc_key"], batch["text"], strict=True):
                shingles = shingle_set(text, shingle)
                row = (doc_id, key, 0, None, None, None)
                if len(shingles):
                    least = minima(shingles, count)
                    keys = (least[: bands * ROWS].reshape(bands, ROWS) * factors).sum(axis=1, dtype=np.uint64)
                    row = (doc_id, key, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), keys.view(np.int64), low_bits(least))
                for values, value in zip(out.values(), row, strict=True):
                    values.append(value)
            yield out

    return map_rows(docs, ["doc_id", "doc_key", "text"], run, SIGNED)


def duplicate_components(keyed: DataFrame, shingle: int, similarity: float, block: int = 1024) -> DataFrame:
    """Every document of ``keyed`` (doc_id, doc_key, text) with n_shingles and the component of its set (null if empty)."""
    spark = keyed.sparkSession
    folder = work_dir(spark, "near-duplicates")
    count = ceil(n_bands(similarity) * ROWS / 64) * 64
    signed = sign_documents(keyed, shingle, similarity)
    signed.write.parquet(f"{folder}/signed")
    signed = spark.read.schema(signed.schema).parquet(f"{folder}/signed")

    # One row per distinct set: exact copies need no comparison.
    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min_by(F.struct("doc_key", "bands"), "doc_key").alias("one"))
    banded = sets.select("set_id", F.posexplode("one.bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("set_id").alias("head"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    # All sets that share a band lie in the group of that band's least set; most bands of a group have the same one.
    grouped = banded.join(heads, ["band", "value"]).select("head", "set_id").distinct()
    grouped.write.parquet(f"{folder}/grouped")
    grouped = spark.read.schema(grouped.schema).parquet(f"{folder}/grouped")
    blocks = grouped.groupBy("head").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = grouped.join(blocks, "head").select("head", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("head", "set_id", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))

    chosen = grouped.select("set_id").distinct().join(signed.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_key", "signature")).alias("one")), "set_id")
    texts = keyed.select("doc_key", "text").join(chosen.select("set_id", "one.*"), "doc_key").dropDuplicates(["doc_key"])

    def with_shingles(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"set_id": batch["set_id"], "signature": batch["signature"], "shingles": [shingle_set(text, shingle).tobytes() for text in batch["text"]]}

    full = map_rows(texts, ["set_id", "signature", "text"], with_shingles, pa.schema([SETS.field(name) for name in ("set_id", "signature", "shingles")]))

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.values(), strict=True))
        for (_, left, right), members in groupby(rows, key=lambda row: row[:3]):
            sides: dict[int, list[tuple]] = {left: [], right: []}
            for row in members:
                sides[row[3]].append(row[4:])
            if all(sides.values()):
                links = find_links(sides[left], sides[right] if left != right else None, similarity, count)
                yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    key = ["head", "left", "right"]
    tasks = placed.join(full, "set_id").repartition(*key).sortWithinPartitions(*key)
    links = map_rows(tasks, [*key, "own", "set_id", "signature", "shingles"], compare, LINKS)
    components = connected_components(links, folder).withColumnRenamed("node", "set_id")
    return signed.select("doc_id", "doc_key", "n_shingles", "set_id").join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).drop("set_id")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each document with n_shingles and component_id, the smallest doc_id that links of ``similarity`` lead to.

    Documents are linked where their sets of word shingles have at least that Jaccard similarity. Null and empty
    texts are linked with nothing. A repeated row is a copy; null doc_ids are never a component's id unless all are.
    """
    members = duplicate_components(_keyed(docs), shingle, similarity)
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = members.join(smallest, "component", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with all its columns; see :func:`near_duplicate_groups`.

    Of rows that repeat one document, one stays. Documents without words stay.
    """
    members = duplicate_components(_keyed(docs), shingle, similarity)
    group = F.coalesce("component", F.col("doc_key").cast("string").cast("binary"))
    kept = members.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("one")).select(F.col("one.doc_key").alias("kept_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("kept_key"))
    return keyed.join(kept, "kept_key").dropDuplicates(["kept_key"]).select("row.*")
