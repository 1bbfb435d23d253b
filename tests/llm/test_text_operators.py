"""Text operators that work document by document, against plain versions and on odd input."""

from __future__ import annotations

import gzip
import json
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from colliderml.llm import decontamination, quality, toxicity, warc
from colliderml.llm.token_trees import TokenTree, personal_data_edits, separate
from colliderml.llm.tokens import Encoder, tokenizer_path

PARTS = ["a", "Word ", " Then,", " thereafter. ", " Ö", "  ", " ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x1c", "'s", "!", "é", "3", "<|endoftext|>", " "]


def random_texts(n: int, parts: list[str] = PARTS, longest: int = 14) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_encoding_whole_texts(name):
    encoder = Encoder(tokenizer_path(name), cache_size=500)
    texts = random_texts(1500) + ["a <|endoftext|> b", "<|ENDOFTEXT|>", "<|endo", "x<|startoftext|>  y"]
    plain = Tokenizer.from_file(tokenizer_path(name))
    whole = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids for i in range(0, len(texts), 100) for ids in encoder.encode(texts[i : i + 100])] == whole
    assert [encoder.count(text) for text in texts] == [len(ids) // 4 for ids in whole]


def test_token_tree_follows_edits():
    encoder, rng = Encoder(tokenizer_path("byte_bpe_50k.json")), random.Random(2)
    for text in random_texts(300, longest=60):
        tree = TokenTree.build(text, encoder, leaf_words=3)
        places = sorted(rng.sample(range(len(text) + 1), k=min(6, len(text) + 1) // 2 * 2))
        edits = separate([(a, b, rng.choice(["", "x", " new words ", "\n"])) for a, b in zip(places[::2], places[1::2], strict=True)], len(text))
        for start, end, new in reversed(edits):
            tree.replace(start, end, new, encoder)
            text = text[:start] + new + text[end:]
        assert "".join(tree.leaves) == text
        assert tree.tokens[1] == encoder.count(text)


def test_personal_data_becomes_placeholders():
    text = "write to jo.doe@mail.example.com or +1 (456) 555-2186 from 10.0.0.1"  # made up for the test
    assert [new for _, _, new in personal_data_edits(text)] == ["<email>", "<phone>", "<address>"]


def test_substring_distance_equals_the_plain_recurrence():
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            before, row[0] = row[0], i
            for j, b in enumerate(text, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
        assert decontamination.substring_distance(pattern, text) == min(row)


def test_items_are_found_with_edits_and_not_in_clean_text():
    item = "the quick brown fox jumps over the lazy dog while seven wizards box quietly"
    finder = decontamination.ItemFinder([item], 0.1)
    assert finder.find(f"before {item.replace('brown', 'brawn').replace('lazy ', '')} after") == {0: 6}
    assert finder.find("the quick brown fox sat down and had tea with seven wizards") == {}
    assert finder.find("") == {}


def test_text_counts_equal_plain_counts():
    for text in random_texts(300, ["a ", "b ", "c ", "\n", "#", "é ", "\t", "a b c "], 30):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(quality.text_counts(text).values()) == expected


def test_labeller_tells_junk_lines_from_content():
    good = ["The words of this line are plain and calm.\nSo are those of the next one here."] * 20
    junk = ["BUY!! NOW!! $$$ *** BUY!! NOW!!\n### *** CHEAP!! CHEAP!! ###"] * 20
    labeller = quality.fit_line_labeller(quality.spliced([(kind, quality.line_figures(t)[0]) for kind, texts in ((True, good), (False, junk)) for t in texts]))
    page = labeller.label(quality.line_figures(f"{good[0]}\n{junk[0]}\n{good[1]}")[0])
    counts = [len(quality.line_figures(t)[0]) for t in (good[0], junk[0], good[1])]
    assert page == [1] * counts[0] + [0] * counts[1] + [1] * counts[2]
    assert 0 < quality.judge(f"{good[0]}\n{junk[0]}", labeller)["content_share"] < 1
    assert set(labeller.label(quality.line_figures(good[0])[0])) == {1}
    assert set(labeller.label(quality.line_figures(junk[0])[0])) == {0}
    assert quality.judge(None, labeller)["kept"] is False


def test_toxicity_is_learnt_and_reaches_misspellings():
    rng = random.Random(3)
    calm = ["river", "stone", "paper", "window", "garden", "table", "morning", "letter", "music", "winter"]
    texts = [(i % 2, rng.choices(calm, k=30) + (["idiot"] if i % 2 else [])) for i in range(200)]
    model = toxicity.fit_toxicity(texts)

    def score(words):
        return model.score(np.array([model.word_logit(word) for word in words]))

    assert score(calm * 3 + ["idiot"]) > 0.7 > 0.5 > score(calm * 3)
    assert score(["iddiot"]) > score(["window"])
    assert 0 <= score([]) <= 1


def test_warc_derivatives_link_to_their_response():
    page = b"<html lang=de><title>T &amp; U</title><script>x()</script><p>One<p>two <a href='/x'>link</a></html>"
    response = {"record_id": "<urn:r>", "target_uri": "http://h/", "date": "2026-01-01T00:00:00Z", "payload_digest": None, "block": b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page}
    metadata, text = warc.derive(response)
    assert metadata["refers_to"] == text["refers_to"] == "<urn:r>"
    assert text["block"].decode() == "T & U\nOne\ntwo link"
    assert text["block_digest"] == warc.digest(text["block"]) and text["source_payload_digest"] == warc.digest(page)
    assert b'"links": [{"tag": "a", "url": "/x"}]' in metadata["block"]
    head, _, rest = warc.warc_bytes(text).partition(b"\r\n\r\n")
    assert f"Content-Length: {len(text['block'])}".encode() in head and rest == text["block"] + b"\r\n\r\n"
    assert warc.derive(dict.fromkeys(response))[1]["block"] == b""


def test_packed_and_chunked_responses_are_read():
    page = "<title>Tür</title><p>One <a href='/x'>link</a>".encode() * 200
    packed, raw = gzip.compress(page), zlib.compressobj(wbits=-15)

    def chunked(data: bytes) -> bytes:
        return b"".join(b"%x;n=1\r\n%s\r\n" % (len(part), part) for part in (data[:50], data[50:])) + b"0\r\n\r\n"

    def derived(headers: str, body: bytes) -> tuple:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + body
        metadata, text = warc.derive(dict.fromkeys(("record_id", "target_uri", "date", "payload_digest")) | {"block": block})
        return json.loads(metadata["block"])["title"], len(json.loads(metadata["block"])["links"]), text["block"], text["source_payload_digest"]

    plain = derived("X: y", page)
    assert plain[:2] == ("Tür", 200)
    assert derived("Transfer-Encoding: chunked", chunked(page)) == plain
    assert derived("content-encoding: GZIP\r\nTransfer-Encoding: chunked", chunked(packed)) == (*plain[:3], warc.digest(packed))
    assert derived("Transfer-Encoding: gzip, chunked", chunked(packed)) == plain
    for coding, body in {"gzip": gzip.compress(page[:99]) + gzip.compress(page[99:]), "deflate": zlib.compress(page), "Deflate": raw.compress(page) + raw.flush(), "br": pa.compress(page, "brotli", asbytes=True), "zstd": pa.compress(page, "zstd", asbytes=True), "gzip, br": page}.items():
        assert derived(f"Content-Encoding: {coding}", body)[:3] == plain[:3], coding


def test_links_to_scripts_are_kept_and_links_inside_scripts_are_not():
    page = b"""<!-- <a href=/no> --><script async src="/a>b.js">x = "<a href='/no'>"</script><script>y = "<img src=/no>"</script><noscript><img src=/i.png></noscript>"""
    metadata, _ = warc.derive(dict.fromkeys(("record_id", "target_uri", "date", "payload_digest")) | {"block": page})
    assert json.loads(metadata["block"])["links"] == [{"tag": "script", "url": "/a>b.js"}, {"tag": "img", "url": "/i.png"}]


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for _ in range(100):
        figures, labeller = rng.normal(size=(rng.integers(1, 8), quality.N_FIGURES)), quality.LineLabeller(rng.normal(size=(quality.N_FIGURES, 2)), 2 * rng.normal(size=(2, 2)))
        scores = figures @ labeller.weights

        def total(labels):
            return sum(scores[i, label] for i, label in enumerate(labels)) + sum(labeller.steps[a, b] for a, b in pairwise(labels))

        assert labeller.label(figures) == list(max(product((0, 1), repeat=len(figures)), key=total))


def test_text_after_an_svg_element_stays():
    seen = [warc.UNSEEN.sub(" ", page) for page in ("a<svg width='1'/>b", "a<svg><path d='x'/><text>no</text></svg>b", "a<svg>b<p>c", "a<SCRIPT>x</script>b")]
    assert seen == ["a b", "a b", "a<svg>b<p>c", "a b"]
