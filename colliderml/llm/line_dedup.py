"""Removing repeated lines with an exact set-similarity join, in DataFrame functions only.

Lines of the same set of words are one entry, kept at its earliest place. Small sets need no more: at a similarity
of 0.9, sets of fewer than nine words resemble none but their equals. For larger ones, the join finds similar sets.

A line's words are ordered from rare to frequent. Two lines of a given Jaccard similarity must share a word among
the first few of either (prefix filter), at places that leave enough words to agree on (positional filter), and
have like sizes (length filter). A 64-bit parity sketch of each word set bounds from below how many words differ.
Pairs that pass are verified on their words, and the later line of a similar pair goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colliderml.sources.storage import work_dir

SPACES = r"[ \t-\r]+"
NOT_SPACE = r"[^ \t-\r]"
RARITY_BUCKETS = 1 << 16
TOKEN_BITS = 56  # of a 63-bit word key; the bits above hold the word's frequency class


def _words(line: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(line, SPACES)), "")


def _spaced(text: Column) -> Column:
    """The text with a space for all white space but line feeds; plain replacements are far faster than a pattern."""
    for space in "\t\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(RARITY_BUCKETS - 1)).cast("int")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also where the body uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _frequency_classes(docs: DataFrame) -> Column:
    """An array with, for each hash bucket of words, four times the binary logarithm of how often its words occur."""
    words = docs.select(F.explode(F.split(F.replace(_spaced(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    classes = [0] * RARITY_BUCKETS
    for row in counts.select("bucket", F.least(F.lit(127), F.floor(4 * F.log2("n"))).alias("class")).collect():  # at most RARITY_BUCKETS rows
        classes[row["bucket"]] = row["class"]
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def _lines(keyed: DataFrame) -> DataFrame:
    """Every line that has a word, with two hashes of its set of words and one of each word."""
    lines = keyed.select("doc_id", "doc_key", F.posexplode(F.split(_spaced(F.col("text")), "\n")).alias("line_no", "line")).where(F.trim("line") != "")
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    sets = lines.select("doc_id", "doc_key", "line_no", F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit("")))).alias("hashes"))
    return sets.select("doc_id", "doc_key", "line_no", F.xxhash64("hashes").alias("high"), F.xxhash64(F.lit(1), "hashes").alias("low"), "hashes")


def _candidates(postings: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """Pairs of places that share a word and pass the length, positional and sketch filters."""
    earlier = earlier.select("word", *(F.col(name).alias(f"earlier_{name}") for name in ("place", "size", "sketch", "at")))
    sizes = F.col("size") + F.col("earlier_size")
    shared = F.ceil(F.lit(similarity / (1 + similarity)) * sizes - 1e-9)
    left_over = F.least(F.col("size") - F.col("at"), F.col("earlier_size") - F.col("earlier_at"))
    pairs = postings.join(earlier, "word").where(
        (F.col("earlier_place") < F.col("place"))
        & (F.least("size", "earlier_size") >= F.lit(similarity) * F.greatest("size", "earlier_size") - 1e-9)
        & (left_over >= shared)
        & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("earlier_sketch"))) <= sizes - 2 * shared)
    )
    return pairs.select("place", "earlier_place").distinct()


def _verified(keyed: DataFrame, pairs: DataFrame, similarity: float, folder: str) -> DataFrame:
    """The later places of pairs whose lines are similar, judged on their words."""
    pairs = _stored(pairs, f"{folder}/pairs")
    places = pairs.select(F.explode(F.array("place", "earlier_place")).alias("place"))
    wanted = places.groupBy(F.col("place.doc_key").alias("doc_key")).agg(F.collect_set("place.line_no").alias("line_nos"), F.first("place.doc_id").alias("doc_id"))
    wanted = _stored(wanted, f"{folder}/wanted")
    picked = _let(F.split("text", "\n"), lambda lines: F.transform("line_nos", lambda i: F.struct(i.alias("line_no"), _words(F.get(lines, i)).alias("words"))))
    texts = keyed.select("doc_key", "text").join(wanted.hint("merge"), "doc_key").select("doc_id", "doc_key", F.explode(picked).alias("one"))
    texts = texts.select(F.struct("doc_id", "doc_key", "one.line_no").alias("place"), "one.words").dropDuplicates(["place"])
    texts = _stored(texts, f"{folder}/lines")
    both = pairs.join(texts, "place").join(texts.select(F.col("place").alias("earlier_place"), F.col("words").alias("earlier_words")), "earlier_place")
    common = F.size(F.array_intersect("words", "earlier_words"))
    similar = common >= F.lit(similarity) * (F.size("words") + F.size("earlier_words") - common) - 1e-9
    return both.where(similar).select("place").distinct()


def _similar_later_lines(keyed: DataFrame, firsts: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Places of ``firsts`` (place, size, sketch, prefix) whose lines are similar to an earlier one.

    Each line is first compared with the earliest line of each of its words alone, which settles most copies of a
    much repeated line. Only lines that this leaves are compared with all earlier ones.
    """
    postings = firsts.select("place", "size", "sketch", F.posexplode("prefix").alias("at", "word"))
    earliest = postings.groupBy("word").agg(F.min(F.struct("place", "size", "sketch", "at")).alias("one"), F.count("*").alias("lines"))
    first = _candidates(postings, earliest.where("lines > 1").select("word", "one.*"), similarity)
    settled = _stored(_verified(keyed, first, similarity, f"{folder}/first"), f"{folder}/settled")
    left = postings.join(settled, "place", "left_anti")
    return settled.unionAll(_verified(keyed, _candidates(left, postings, similarity), similarity, f"{folder}/second"))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Remove each line that equals or resembles an earlier one, over all documents in order of doc_id.

    Lines resemble each other where the Jaccard similarity of their sets of words is at least ``similarity``. A line
    is judged against all earlier lines, whether these are removed or not. Lines without words stay.
    Returns the rows of ``docs`` with the remaining lines as ``text``: null stays null, and a text may become empty.
    Rows that repeat a document whole are treated alike.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    lines = _lines(keyed)
    classes = _frequency_classes(docs)

    def key(h: Column) -> Column:
        """Orders words from rare to frequent, and tells them apart."""
        return F.shiftleft(F.get(classes, _bucket(h)), TOKEN_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << TOKEN_BITS) - 1)))

    n = F.size("hashes")
    has_neighbours = n >= F.lit(similarity) * (n + 1) - 1e-9  # a set that differs shares at most n of n + 1 words
    described = lines.select(
        "high",
        "low",
        F.struct("doc_id", "doc_key", "line_no").alias("place"),
        n.alias("size"),
        F.aggregate("hashes", F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int")))).alias("sketch"),
        F.when(has_neighbours, F.slice(F.sort_array(F.transform("hashes", key)), 1, (n - F.ceil(F.lit(similarity) * n - 1e-9) + 1).cast("int"))).alias("prefix"),
    )
    firsts = described.groupBy("high", "low").agg(F.min(F.struct("place", "size", "sketch", "prefix")).alias("one")).select("one.*")
    folder = work_dir(docs.sparkSession, "line-dedup")
    firsts = _stored(firsts, f"{folder}/firsts")
    kept = firsts.join(_similar_later_lines(keyed, firsts, similarity, folder), "place", "left_anti")
    kept = kept.groupBy(F.col("place.doc_key").alias("kept_key")).agg(F.collect_list("place.line_no").alias("kept_lines"))
    kept = _stored(kept, f"{folder}/kept")
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("kept_key")).join(kept.hint("merge"), "kept_key", "left")

    def rest(lines: Column) -> Column:
        blank = F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike(NOT_SPACE), i)), lambda i: i.isNotNull())
        numbers = F.array_sort(F.concat(blank, F.coalesce("kept_lines", F.array().cast("array<int>"))))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    text = _let(F.split("row.text", "\n"), rest)
    return whole.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
