"""Toxicity scores from subword-bag embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean of its words, and a linear
softmax on top tells toxic from clean; vectors and softmax are trained together. Misspelt words share most
n-grams with the words they come from, so they score alike without having been seen.

A document is as toxic as its worst passage: a few insults in a long text would vanish in one mean over all
words. Training therefore looks for the worst passage of each document anew in every epoch and learns the
document's label from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows

EDGES = ".,;:!?\"'()[]{}<>-"
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def split_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation around them."""
    return [word for word in (part.strip(EDGES) for part in (text or "").lower().split()) if word]


def ngrams(word: str, buckets: int) -> list[int]:
    """Buckets of the word's character n-grams of 3 to 5, its edges marked."""
    marked = f"<{word}>"
    return [crc32(marked[i : i + n].encode("utf-8", "surrogatepass")) % buckets for n in (3, 4, 5) for i in range(max(1, len(marked) - n + 1))]


class ToxicityModel(NamedTuple):
    """``gram_logits``: each n-gram vector's product with the softmax weights, all that scoring needs."""

    gram_logits: np.ndarray
    bias: float
    passage: int

    def word_logit(self, word: str) -> float:
        return float(self.gram_logits[ngrams(word, len(self.gram_logits))].mean())

    def score(self, logits: np.ndarray) -> float:
        """The toxic class's probability in the worst passage of a text, given its words' logits."""
        worst = passage_means(logits, self.passage).max() if len(logits) else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -500, 500))))


def passage_means(logits: np.ndarray, passage: int) -> np.ndarray:
    """The mean of every run of ``passage`` words; of the whole text where it is shorter, as if padded with zeros."""
    if len(logits) <= passage:
        return logits.sum(keepdims=True) / passage
    sums = np.concatenate([[0.0], np.cumsum(logits)])
    return (sums[passage:] - sums[:-passage]) / passage


def fit_toxicity(documents: list[tuple[int, list[str]]], passage: int = 8, buckets: int = 1 << 17, size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1) -> ToxicityModel:
    """Train on (label, words) pairs with Adagrad steps on each document's worst passage."""
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    texts = [np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words], np.int64) for _, words in documents]
    grams = [np.array(ngrams(word, buckets)) for word in vocabulary]
    flat, starts = np.concatenate(grams), np.cumsum([0, *map(len, grams)])[:-1]
    lengths = np.array([len(g) for g in grams])
    vectors, softmax, bias = rng.normal(0, 0.1, (buckets, size)), rng.normal(0, 0.1, (size, 2)), np.zeros(2)
    past_vectors, past_softmax, past_bias = np.full(buckets, 1e-6), np.full((size, 2), 1e-6), np.full(2, 1e-6)
    labels = np.array([label for label, _ in documents])
    shares = len(labels) / 2 / np.maximum(1, np.bincount(labels, minlength=2))
    for epoch in range(epochs):
        gram_logits = vectors @ (softmax[:, 1] - softmax[:, 0])
        word_logits = np.add.reduceat(gram_logits[flat], starts) / lengths
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
            bags, owner = [], []
            for row, i in enumerate(batch):
                words = texts[i]
                if epoch == 0:  # nothing is known yet: all words alike
                    at, n = 0, len(words)
                else:
                    at, n = int(passage_means(word_logits[words], passage).argmax()), passage
                bags.append(words[at : at + n])
                owner.append(np.full(len(bags[-1]), row))
            words, owner = np.concatenate(bags), np.concatenate(owner)
            per_bag = np.maximum(np.bincount(owner, minlength=len(batch)), passage)
            used = np.concatenate([grams[w] for w in words]) if len(words) else np.zeros(0, np.int64)
            part = np.repeat(1 / lengths[words] / per_bag[owner], lengths[words])
            bag_of = np.repeat(owner, lengths[words])
            means = np.stack([np.bincount(bag_of, part * vectors[used, d], len(batch)) for d in range(size)], 1)
            logits = means @ softmax + bias
            chance = np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))
            slope = (chance - np.eye(2)[labels[batch]]) * shares[labels[batch]][:, None] / len(batch)
            to_softmax, to_bias, to_means = means.T @ slope, slope.sum(0), slope @ softmax.T
            rows, place = np.unique(used, return_inverse=True)
            to_vectors = np.stack([np.bincount(place, part * to_means[bag_of, d], len(rows)) for d in range(size)], 1)
            past_vectors[rows] += (to_vectors**2).mean(1)
            vectors[rows] -= rate * to_vectors / np.sqrt(past_vectors[rows])[:, None]
            past_softmax += to_softmax**2
            softmax -= rate / 10 * to_softmax / np.sqrt(past_softmax)
            past_bias += to_bias**2
            bias -= rate / 10 * to_bias / np.sqrt(past_bias)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), passage)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_chars: int = 20_000) -> ToxicityModel | None:
    """Fit on at most ``max_docs`` documents that ``labels.toxic`` marks, half of them toxic where there are enough.

    They are chosen by a hash of doc_id among texts of at most ``max_chars`` characters. Returns None where the
    labels don't show both kinds.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for kind in (0, 1):
        part = marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").collect()  # at most max_docs rows of max_chars
    if len({row.toxic for row in rows}) < 2:
        return None
    return fit_toxicity([(row.toxic, split_words(row.text)) for row in sorted(rows)])


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None, cache_size: int = 500_000) -> DataFrame:
    """The toxic class's probability for every whole text; null and empty texts, or no model, score low alike."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        known: dict[str, float] = {}

        def logit(word: str) -> float:
            if word not in known:
                if len(known) >= cache_size:
                    known.clear()
                known[word] = model.word_logit(word)
            return known[word]

        for batch in batches:
            scores = [model.score(np.array([logit(word) for word in split_words(text)])) if model else 0.0 for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "score": scores}

    return map_rows(docs, ["doc_id", "text"], run, SCORES)
