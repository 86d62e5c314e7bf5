"""Byte-level tokens, spelling variants and resampling against plain versions on small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from repolens.llm import byte_pairs, importance, spelling

SCHEMA = "doc_id long, text string, ids string, word string, n long, score long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "w", i, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def encoding():
    return byte_pairs.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_the_librarys_and_decode_to_the_same_bytes(spark, encoding):
    draw = random.Random(5)
    mixed = ["".join(draw.choices("ab1!' \n\t 　é中\x1c😀", k=draw.randrange(90))) for _ in range(300)]
    texts = [*enumerate([*mixed, None, "", "<|endoftext|>", "it's o'clock", mixed[0]]), (None, "no id"), (0, "again")]
    rows = byte_pairs.decoded(byte_pairs.encoded(table(spark, texts), encoding), encoding).collect()
    want = [(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.text_bytes)) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert byte_pairs.encoded(table(spark, []), encoding).count() == 0


def test_long_texts_are_cut_where_no_token_can_reach_across(encoding, monkeypatch):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abc12,' \n é", k=400)) for _ in range(300)]
    want = [encoding.encode_ordinary(text) for text in texts]
    monkeypatch.setattr(byte_pairs, "STRETCH", 5)
    assert [byte_pairs.encode(encoding, text) for text in texts] == want
    monkeypatch.undo()
    for run in (" \n" * 300_000 + "x", "a" * 300_000, "中。" * 100_000):
        assert encoding.decode_bytes(byte_pairs.encode(encoding, run)).decode() == run


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(texts, thinning):
    n = collections.Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % thinning == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(close[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(close[w]), n.get(form[w]) or 0) for w in n)


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch, block_rows):
    draw = random.Random(7)
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(spelling, "TOGETHER", 3)
    stems = ["".join(draw.choices(["ba", "né", "tion", "Pre", "o", "ß", "st"], k=draw.randint(3, 6))) for _ in range(50)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([3, 30, 300])
        for _ in range(draw.randrange(8)):
            at = draw.randrange(len(stem))
            words += [stem[:at] + draw.choice(["", "x", stem[at] * 2]) + stem[at + 1 :]] * draw.choice([1, 2, 25])
    draw.shuffle(words)
    texts = [(i, draw.choice([" ", "-", "\n3"]).join(words[i::40])) for i in range(40)]
    texts += [(40, None), (41, ""), (None, texts[3][1]), texts[4], (42, "aaaaaaab" * 9000), (43, "aaaaaaab" * 9000 + "b")]
    rows = spelling.spelling_variants(table(spark, texts), thinning=5).collect()
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)
    assert got == variants_by_hand(texts, 5)
    assert any(r[1] for r in got)
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def drawn_by_hand(texts, target, longest, buckets, fewest, percent):
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (collections.Counter(b for text in side for b in features(text)[1]) for side in ([x for _, x in texts], target))
    big_s, big_t, out = sum(s.values()), sum(t.values()), []
    for doc_id, text in texts:
        n_words, found = features(text)
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in found
        ]
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id if doc_id is not None else -1, len(found), weight, score, 0, n_words])
    able = sorted((r for r in out if r[5] >= fewest), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(r[:5] for r in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    draw = random.Random(8)
    vocabulary = ["Alpha", "beta", "ünder", "x1", "Ça", "中文", "delta", "omega"]
    texts = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(120)]
    texts += [(200, None), (201, ""), (202, "--- !"), (None, texts[5][1]), texts[7]]
    target = [" ".join(draw.choices(vocabulary[:3], k=30)) for _ in range(9)] + [None, ""]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    rows = importance.resampled(table(spark, texts), items, longest, buckets=50, fewest_words=10, percent=30).collect()
    got = sorted([-1 if r.doc_id is None else r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0] for r in rows)
    assert got == drawn_by_hand(texts, target, longest, 50, 10, 30)
    assert importance.resampled(table(spark, []), items).count() == 0
    assert importance.resampled(table(spark, texts), items.limit(0)).count() == len(texts)
