import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm import collocations as module
from meterflow.llm.collocations import collocations, exact_score


def _brute_force(rows, min_count, longest, top):
    """Counts every phrase of every piece in plain Python."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    inside = lambda p, q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    found = {}
    for p, a in often.items():
        if any(q[0] == p[0] and len(q) > len(p) and f >= a and inside(p, q) for q, f in often.items()):
            continue
        lang, words = p[0], p[1:]
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, sizes[lang]))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang in sorted(found)
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(found[lang])[:top], 1)
    ]


def _texts():
    """Made-up texts with recurring phrases, odd blanks, capitals, other scripts and nulls."""
    pick = random.Random(4)
    words = ["the", "The", "of", "é", "水", "new", "york", "times", "x y", "a"]
    rows = []
    for _ in range(120):
        parts = [" ".join(pick.choices(words, k=pick.randrange(1, 9))) for _ in range(4)]
        parts.insert(2, pick.choice(["New York  times of the\tday", "one two three four five six seven", ""]))
        rows.append((pick.choice(["en", "de", None]), "".join(p + pick.choice([". ", "\n", ", ", " "]) for p in parts)))
    return [*rows, ("en", None), ("en", ""), ("fr", "one two three four five " * 30), ("fr", "w" * 3000 + " one two")]


@pytest.mark.parametrize("budget", [1 << 20, 15])
def test_phrases_match_brute_force(spark, monkeypatch, budget):
    monkeypatch.setattr(module, "BLOCK", 700)
    docs = spark.createDataFrame(_texts(), "lang string, text string").withColumn("words", F.lit(1))
    got = collocations(docs, min_count=8, longest=5, top=40, budget=budget).collect()
    assert sorted(tuple(r) for r in got) == _brute_force(_texts(), 8, 5, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 99_999_999_999_989, 9_999_999_999_999_937, 99_999_999_999_991, 99_999_999_999_997
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(exact_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (l * r)
