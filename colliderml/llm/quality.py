"""Quality rules: simple text counts, then a line labeller that tells content from boilerplate.

A linear-chain conditional random field scores each line of a document as content or boilerplate from a few
figures of the line, and the step from one line to the next. Viterbi decoding finds the best labelling of the
whole document, and the share of words in content lines decides whether the document is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colliderml.llm.arrow import map_rows

SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, STOPS, SPACES = b"0123456789", b".,;:!?", b" \t\n\r\x0b\f"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICTS = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_())])
LINES = pa.schema([("good", pa.bool_()), ("lines", pa.binary())])
N_FIGURES = 9


class LineLabeller(NamedTuple):
    """Weights of the random field; label 1 is content."""

    weights: np.ndarray  # figures x labels
    steps: np.ndarray  # label x next label

    def label(self, figures: np.ndarray) -> list[int]:
        """The most likely labels of a document's lines (Viterbi)."""
        if not len(figures):
            return []
        (aa, ab), (ba, bb) = self.steps.tolist()
        (a, b), *others = (figures @ self.weights).tolist()
        back = []
        for x, y in others:
            from_b, to_b = (b + ba > a + aa), (b + bb > a + ab)
            back.append((from_b, to_b))
            a, b = x + max(a + aa, b + ba), y + max(a + ab, b + bb)
        labels = [int(b > a)]
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]


def text_counts(text: str) -> dict[str, int]:
    """Words and the figures of the base rules over a whole text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # splits bytes at space and \t to \r only
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated, covered = 0, 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - _count(raw, SPACES),
        "n_symbols": _count(raw, SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


def _count(raw: bytes, of: bytes) -> int:
    return len(raw) - len(raw.translate(None, of))


def line_figures(text: str) -> tuple[np.ndarray, list[int]]:
    """A row of figures, each from 0 to about 1, for every line with a word; and the lines' words."""
    rows, sizes, seen = [], [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, upper, lower = len(line), _count(line, UPPER), _count(line, LOWER)
        letters = max(1, upper + lower)
        figures = (1, min(1, len(words) / 30), upper / letters, _count(line, SYMBOLS) / n, _count(line, DIGITS) / n, _count(line, STOPS) / n)
        rows.append((*figures, line in seen, 1 - len(set(words)) / len(words), min(1, n / len(words) / 20)))
        sizes.append(len(words))
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, N_FIGURES), sizes


def spliced(documents: list[tuple[bool, np.ndarray]], seed: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pages joined from two documents each, as (label of each line, figures of the lines).

    Only whole documents are marked good or poor. Joined at random, as many poor ones as good ones, they show the
    labeller how long content and boilerplate last and what a change from one to the other looks like.
    """
    rng = np.random.default_rng(seed)
    kinds = [[lines for good, lines in documents if good == kind] for kind in (False, True)]
    pages = []
    for _ in range(len(documents) // 2 + 1):
        parts = [(kind, kinds[kind][rng.integers(len(kinds[kind]))]) for kind in rng.integers(2, size=2)]
        pages.append((np.concatenate([np.full(len(lines), kind) for kind, lines in parts]), np.concatenate([lines for _, lines in parts])))
    return pages


def fit_line_labeller(pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 100, rate: float = 0.2, penalty: float = 1e-4) -> LineLabeller:
    """Maximum likelihood by gradient steps; each page is (1 or 0 for each line that is content or not, figures of its lines)."""
    longest = max(len(x) for _, x in pages)
    figures = np.zeros((len(pages), longest, N_FIGURES))
    there = np.zeros((len(pages), longest, 1))
    truth = np.zeros((len(pages), longest, 2))
    for i, (labels, x) in enumerate(pages):
        figures[i, : len(x)], there[i, : len(x)], truth[i, : len(x)] = x, 1, np.eye(2)[labels]
    weight = 1 / there.sum()
    true_figures = np.einsum("ptf,ptl->fl", figures, truth) * weight
    true_steps = np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:]) * weight
    theta = np.zeros((N_FIGURES + 2, 2))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for epoch in range(1, epochs + 1):
        steps, emit = theta[N_FIGURES:], figures @ theta[:N_FIGURES]
        ahead = [emit[:, 0]]
        for t in range(1, longest):
            ahead.append(np.where(there[:, t], _both(ahead[-1], steps) + emit[:, t], ahead[-1]))
        total = np.logaddexp(ahead[-1][:, :1], ahead[-1][:, 1:])
        after, expected, pairs = np.zeros((len(pages), 2)), np.zeros((N_FIGURES, 2)), np.zeros((2, 2))
        for t in range(longest - 1, -1, -1):
            share = weight * there[:, t]
            expected += figures[:, t].T @ (np.exp(ahead[t] + after - total) * share)
            if t:
                onward = emit[:, t] + after
                pairs += np.exp(steps) * ((np.exp(ahead[t - 1] - total / 2) * share).T @ np.exp(onward - total / 2))
                after = np.where(there[:, t], _both(onward, steps.T), after)
        slope = np.vstack([true_figures - expected, true_steps - pairs]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * mean / (1 - 0.9**epoch) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    return LineLabeller(theta[:N_FIGURES], theta[N_FIGURES:])


def _both(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log of the summed weight of reaching each label from either label."""
    return np.logaddexp(scores[:, :1] + steps[0], scores[:, 1:] + steps[1])


def train_line_labeller(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_lines: int = 50) -> LineLabeller | None:
    """Fit the labeller on at most ``max_docs`` documents that ``labels.quality`` marks, chosen by a hash of doc_id.

    A good document's lines are taken as content, a bad one's as boilerplate, and both are joined to pages that hold
    either or both (:func:`spliced`). Documents of more than ``max_lines``
    lines are not used for training. Returns None where the labels don't show both kinds.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [(good, line_figures(text or "")[0]) for good, text in zip(batch["good"], batch["text"], strict=True)]
            found = [(good, figures) for good, figures in found if 0 < len(figures) <= max_lines]
            yield {"good": [good for good, _ in found], "lines": [figures.astype("<f4").tobytes() for _, figures in found]}

    rows = map_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["good", "text"], run, LINES).collect()  # at most max_docs rows
    if len({row.good for row in rows}) < 2:
        return None
    return fit_line_labeller(spliced([(row.good, np.frombuffer(row.lines, "<f4").reshape(-1, N_FIGURES).astype(np.float64)) for row in sorted(rows)]))


def judge(text: str | None, labeller: LineLabeller | None, min_share: float = 0.5) -> dict:
    """Counts, base rules and the labeller's verdict for one text; null is empty.

    The base rules reject fewer than 50 words, and texts of which more than half the words lie in repeated
    three-word windows. Without a labeller they decide alone.
    """
    text = text or ""
    counts = text_counts(text)
    failed = counts["n_words"] < 50 or 100 * counts["n_repeat_words"] > 50 * counts["n_words"]
    figures, sizes = line_figures(text)
    content = sum(n for n, label in zip(sizes, labeller.label(figures), strict=True) if label) if labeller else sum(sizes)
    share = content / max(1, sum(sizes))
    return counts | {"base_failed": failed, "content_share": share, "kept": not failed and share >= min_share}


def quality_verdicts(docs: DataFrame, labeller: LineLabeller | None) -> DataFrame:
    """One row per document with its counts, content share and verdict; see :func:`judge`."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [judge(text, labeller) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"]} | {name: [row[name] for row in found] for name in VERDICTS.names[1:]}

    return map_rows(docs, ["doc_id", "text"], run, VERDICTS)


def keep_good_documents(docs: DataFrame, labeller: LineLabeller | None) -> DataFrame:
    """The documents that the rules keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([judge(text, labeller)["kept"] for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
