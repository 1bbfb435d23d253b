"""Token alignment, lexical search and URL rules, against brute force on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from math import floor, log

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from colliderml.llm.lexical_search import rank_documents
from colliderml.llm.token_alignment import align_corpus, byte_alphabet, pair_table, token_groups
from colliderml.llm.tokens import tokenizer_path
from colliderml.llm.url_filters import judge_urls, page_links

SCHEMA = "doc_id bigint, text string, chunk string, score bigint"  # extra columns with names that operators use


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "token", "tokenization", "naïve", "日本語", "x1", "🙂", "<s>", "<|endoftext|>", "isn't", "co-op", "ß", "é"]
    odd = [None, "", " ", "  two  spaces ", "\ttab\r\nline\n\n end", "marked ▁ text", "a b 　c", "\x00 \x1c", " lead", "long " * 5000]
    texts = odd + [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return list(enumerate([*texts, texts[20], texts[20]]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], SCHEMA).repartition(3)


def test_alignment_equals_whole_texts_compared_byte_by_byte(spark, docs, rows):
    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    alphabet = byte_alphabet()
    names = {i: bytes(alphabet.get(c, 0) for c in token) for token, i in a.get_vocab().items()}

    def piece(i: int) -> bytes:
        name = b.id_to_piece(i)
        return bytes.fromhex(name[3:5]) if b.is_byte(i) else name.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for i, text in rows:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts = [names[t] for t in x], [piece(t) for t in y]
        groups, links = [], []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            ends = [{end: k for k, end in enumerate(accumulate(map(len, side)))} for side in parts]
            p = q = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                i_a, i_b = ends[0][end], ends[1][end]
                groups.append(f"{','.join(map(str, x[p : i_a + 1]))}|{','.join(map(str, y[q : i_b + 1]))}")
                links.append((x[i_a], y[i_b]))
                p, q = i_a + 1, i_b + 1
        counts.update(links)
        found[i] = (x, y, groups, links) if groups else ([], [], [], [])
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    expected = {
        i: (len(x), len(y), len(g), len(l), sum(counts[p] == most[p[1]] for p in l), sum(counts[p] for p in l), sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, (x, y, g, l) in found.items()
    }
    assert not found[5][0] and found[4][0] and len({len(g) for _, _, g, _ in found.values()}) > 10
    for chunk_parts in (20, 2_000_000):
        assert {r.doc_id: tuple(r)[1:] for r in align_corpus(docs, a_path, b_path, shares=4, chunk_parts=chunk_parts).collect()} == expected
    assert {(r.a, r.b): (r.links, r.best) for r in pair_table(docs, a_path, b_path, shares=3, chunk_parts=50).collect()} == {p: (n, n == most[p[1]]) for p, n in counts.items()}
    assert {r.doc_id: r.groups for r in token_groups(docs, a_path, b_path).collect()} == {i: ";".join(g) or None for i, (_, _, g, _) in found.items()}
    assert align_corpus(docs.limit(0), a_path, b_path).count() == 0


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(rows: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = {i: Counter(terms(text)) for i, text in rows}
    known, length = sum(map(bool, held.values())), sum(sum(c.values()) for c in held.values())
    out = []
    for item_id, text in items:
        scores = []
        for i, own in held.items():
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = floor(1000 * log((2 * known + 2) / (2 * sum(c[term] > 0 for c in held.values()) + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (25 + 75 * sum(own.values()) * known // length)))
            scores.append((-score, i))
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(out, key=repr)


def test_search_ranks_like_brute_force(spark, docs, rows):
    items = [(1, "The TOKEN, the token"), (2, "日本語 naïve"), (3, None), (4, "?!"), (5, "unseen"), (6, "x1 isn't"), (7, "long")]
    table = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    for entries in (10, 8_000_000):  # in blocks of about one item, and all at once
        found = rank_documents(docs, table, top=4, entries=entries)
        assert sorted(map(tuple, found.collect()), key=repr) == ranked(rows, items, 4)
    assert rank_documents(docs.limit(0), table).count() == 0
    assert rank_documents(docs, table.limit(0)).columns == found.columns


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/de/good", "allow"), (None, "/", "block")]


def test_blocks_follow_redirects_and_canonical_links(spark):
    # Made-up pages.
    pages = [
        (1, "http://a.com/de/x", None),
        (2, "https://b.net/copy?x=1#top", '<link rel="canonical" href="http://A.com/de/x#part">'),
        (3, "https://b.net/dir/old", "<META http-equiv='refresh' content='0; URL=../copy'><meta http-equiv=Refresh content=\"5;url=new\">"),
        (4, "https://b.net/dir/new", None),
        (5, "http://c.org/kept", None),
        (6, "http://a.com/de/good/1", None),
        (7, "http://EXAMPLE.org/es/1", None),
        (8, "http://other.net/", '<link rel="stylesheet" href="http://a.com/de/x">'),
        (9, None, "<link rel=canonical href=/x>"),
        (10, "no address", None),
        (11, "https://chain3.net/", None),
        (1, "http://a.com/de/x", None),
        (12, "http://notcom/de/", ""),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, host string")
    redirects = spark.createDataFrame(
        [("https://b.net/dir/new", "http://b.net/copy?x=1"), ("http://c.org/kept", "http://a.com/de/x"), ("http://chain2.net/", "https://chain3.net/"),
         ("http://chain2.net/", "http://chain1.net"), ("http://chain1.net", "http://sub.example.org/es/"), (None, "http://a.com/de/x")],
        "url string, target string",
    )
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, judge_urls(table, rules, redirects).collect()))
    verdicts = {page: (rule, verdict) for page, _, _, rule, verdict in found}
    assert len(found) == len(pages)
    assert verdicts == {
        1: ("com/de/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "block"), 5: ("org/", "allow"), 6: ("com/de/good", "allow"),
        7: ("example.org/es/", "block"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"), 11: (None, "block"), 12: (None, "allow"),
    }
    assert {page: (host, path) for page, host, path, *_ in found if page in (2, 7, 9, 10)} == {2: ("b.net", "/copy"), 7: ("example.org", "/es/1"), 9: ("", ""), 10: ("", "")}
    assert {tuple(r) for r in page_links(table).collect() if r.url} == {
        (pages[1][1], "http://A.com/de/x#part"), (pages[2][1], "https://b.net/dir/../copy"), (pages[2][1], "https://b.net/dir/new"),
    }
    assert judge_urls(table, rules.limit(0)).where("verdict = 'block'").count() == 0
    assert judge_urls(table.limit(0), rules, redirects).count() == 0
