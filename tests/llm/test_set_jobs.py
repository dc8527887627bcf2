"""Middle spans, set links and source divergence against brute-force versions, on
small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tracemask.llm import middle_spans, source_divergence


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def model_middle(key, text):
    text = text or ""
    n = len(text)
    one, two, three, four = (int(sha(f"1:{'' if key is None else key}")[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if four % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    letters = "abc é ß 漢 🙂 <PSM> \n\t\0"
    passage = "".join(rng.choice(letters) for _ in range(30_000)).replace("<P>", "").replace("<S>", "").replace("<M>", "")
    texts = [None, "", " ", "<", "<P", "a<P>", "<S><M>", "P>", "🙂", "é" * 9000, passage, "x" + passage, passage[500:] + "<M" + ">", "a" * 40_000]
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(200)]


def test_middles_match_plain_python(spark, odd_texts):
    rows = [(i, text, "fr", 0) for i, text in enumerate(odd_texts)] + [(None, "no key", None, 0), (10, odd_texts[10], "fr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = middle_spans.move_middles(docs)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert Counter(tuple(r) for r in found.collect()) == Counter((key, *model_middle(key, text)) for key, text, _, _ in rows)
    restored = found.select("doc_id", middle_spans.restored_text("output", "form").alias("text")).collect()
    assert Counter(tuple(r) for r in restored) == Counter((key, text or "") for key, text, _, _ in rows)
    assert middle_spans.move_middles(docs.limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_equal(odd_texts):
    passage = odd_texts[10].encode() * 3

    def chunks(text):
        data = np.frombuffer(text, np.uint8)
        bounds = middle_spans.chunk_bounds(data, np.array([0, len(data)]))
        assert bounds[0] == 0 and bounds[-1] == len(data) and np.diff(bounds).max() <= middle_spans.MOST_CHUNK
        return {text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)}

    alone, moved = chunks(passage), chunks(b"another beginning " * 40 + passage)
    assert len(alone & moved) >= 0.8 * len(alone) > 8


def model_sets(texts, size=3):
    sets = []
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    return sets


def model_components(keys, sets, percent=90):
    parent = list(range(len(sets)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            parent[top(i)] = top(j)
    lowest = {}
    for i, key in enumerate(keys):
        lowest[top(i)] = min(lowest.get(top(i), key), key)
    return [lowest[top(i)] for i in range(len(sets))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return words


@pytest.fixture(scope="module")
def near_texts():
    """Families of texts at all distances around the limit, long and short."""
    rng = random.Random(9)
    texts = [None, "", "  \n", "One", "one", "one two", "one two", "ONE TWO", "É a b", "é a b", "a\0b c d", "a b c d"]
    for _ in range(60):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 10, 11, 12, 20, 30, 60, 150, 400]))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(edited(rng, base, rng.randint(0, max(1, len(base) // 50)))))
    return texts


def model_sources(rows, least=10):
    groups, documents = {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(words)
        documents.setdefault(lang, Counter()).update(set(words))
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: shares(counts) for source, counts in sources.items()}
        usual = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t) for t in kept if sources[source][t] and p[t] > usual[t]]
            found += [(lang, source, "pair", item, -value, rank) for rank, (value, item) in enumerate(sorted(pairs), 1)]
            found += [(lang, source, "term", item, -value, rank) for rank, (value, item) in enumerate(sorted(terms)[:10], 1)]
    return Counter(found)


def test_source_divergence_matches_plain_python(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdé" for b in "xyzWQß漢"]
    rows = []
    for _ in range(300):
        source = rng.choice(["web", "news", "forum", "wiki", "", None])
        some = words[:20] if source == "web" else words[rng.randint(0, 9):]
        rows.append(("1, ".join(rng.choice(some) for _ in range(rng.randint(0, 12))), rng.choice(["en", "de", None]), source))
    rows += [(None, "en", "empty"), ("Once only", "fr", "a"), ("twice", "fr", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 0, 1) for row in rows], "text string, lang string, source string, value int, rank int")
    got = Counter(tuple(r) for r in source_divergence.compare_sources(docs.repartition(4)).collect())
    assert got == model_sources(rows)
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0
