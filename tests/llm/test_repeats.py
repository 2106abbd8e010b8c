"""Repeated passages, spelling variants and importance resampling against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from smeltery.llm import repeats, resampling, spelling


@pytest.fixture(scope="module")
def passages(spark, docs):
    """Invented texts that share passages, with periodic, very long and repeated rows and one without an id."""
    rng = random.Random(8)
    own = lambda n: "".join(rng.choice("abcde é") for _ in range(n))  # noise that never repeats by chance
    shared = own(450)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = [*texts.items(), (500, own(300) + shared + own(20)), (501, shared[100:350]), (502, own(900) + shared[50:249] + own(5)), (503, "ab" * 4000), (504, own(1_100_000) + shared),
            (505, own(250)), (505, own(260)), (None, shared), (506, own(400)), (507, own(201) * 2)]
    return rows + [rows[-2]]


def _repeated(rows, length, keep_first=False):
    """Kept bytes of each row, by the strings' occurrences in order of id and place."""
    texts = sorted(((-1 if i is None else i, (t or "").encode()) for i, t in rows), key=lambda x: x[0])
    seen, first = Counter(), {}
    for at, (_, t) in enumerate(texts):
        for s in range(len(t) - length + 1):
            w = hash(t[s:s + length])
            seen[w] += 1
            first.setdefault(w, (at, s))
    out = []
    for at, (i, t) in enumerate(texts):
        covered = np.zeros(len(t), bool)
        for s in range(len(t) - length + 1):
            w = hash(t[s:s + length])
            if seen[w] > 1 and not (keep_first and first[w] == (at, s)):
                covered[s:s + length] = True
        out.append((i, np.frombuffer(t, np.uint8)[~covered].tobytes(), int((np.diff(covered, prepend=False) & covered).sum())))
    return sorted(out)


@pytest.mark.parametrize("sorted_bytes", [1 << 20, 300])
def test_repeated_passages(spark, passages, monkeypatch, sorted_bytes):
    """Both for rare seeds, whose suffixes are sorted, and for common ones, whose strings are counted."""
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    found = repeats.without_repeats(spark.createDataFrame(passages, "doc_id long, text string")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_spans) for r in found) == _repeated(passages, 200)
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in found) and sum(r.doc_id is None for r in found) == 1


def test_first_copies_stay(spark, passages):
    rows = list(dict(passages).items())
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 150, keep_first=True).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_spans) for r in found) == _repeated(rows, 150, True)


def test_earlier_copies():
    data = np.frombuffer(b"abcabcabcxabc" * 3, np.uint8)
    copy = repeats.earlier_copies(data, np.arange(len(data) - 5), 6)
    for i, j in enumerate(copy.tolist()):
        earlier = [k for k in range(i) if data[k:k + 6].tobytes() == data[i:i + 6].tobytes()]
        assert (j in earlier) if earlier else j == -1


def test_empty_tables(no_docs):
    assert repeats.without_repeats(no_docs).count() == 0
    assert spelling.variants(no_docs).count() == 0
    assert resampling.resample(no_docs, no_docs, 10, 1).count() == 0


def _edits(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    begin = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[begin + (len(a) == len(b)):] == b[begin + 1:]


@pytest.mark.parametrize("block", [512, 3])
def test_spelling_variants(spark, monkeypatch, block):
    """Invented words with edits of edits, among them a very long one; small blocks make groups meet in several places."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    known = ["".join(rng.choice("abÀÿ") for _ in range(rng.randint(5, 8))) for _ in range(150)] + ["z" * 70_000, "z" * 70_001]
    texts = [" ".join([w] * rng.randint(1, 40)) + ",Ă3x" for w in known] + [None, "", "ABBA abba", "word" * 2]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if _edits(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    want = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    assert form
    found = spelling.variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_resampling(spark, docs):
    target = spark.createDataFrame([("line of words here",), ("changed tail",), (None,)], "text string")
    rows = docs.select("doc_id", "text").collect()

    def buckets(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 50 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]

    s, t = (Counter(b for r in x for b in buckets(r.text)) for x in (rows, target.collect()))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for r in rows:
        own = buckets(r.text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[:8], 16)
        want[r.doc_id] = [r.doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((x for x in want.values() if x[1] >= 20), key=lambda x: (-x[3], x[0]))
    for i, x in enumerate(able[:len(able) * 30 // 100]):
        x[4] = i + 1
    found = resampling.resample(docs, target, percent=30, seed=7, buckets=50)
    assert {r.doc_id: list(r) for r in found.collect()} == want


def test_summed_gains():
    """Bit planes give the plain sum, for counts of many bits and gains of both signs."""
    rng = np.random.default_rng(1)
    gain = rng.integers(-30_000, 30_000, 70)
    bounds = np.array([0, 0, 5000, 5001, 9000])
    found = rng.integers(0, 70, 9000) // rng.integers(1, 70, 9000)
    want = [int(gain[found[a:b]].sum()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert resampling.summed_gains(found, bounds, resampling.gain_planes(gain), 70).tolist() == want
