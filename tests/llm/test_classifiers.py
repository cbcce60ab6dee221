import random

import numpy as np

from meterflow.llm import quality, toxicity
from meterflow.llm.labelled import examples, fold


def _sentences(n, seed=0):
    """Made-up sentences of everyday words."""
    pick = random.Random(seed)
    words = "the river runs past old houses where people read write cook and talk about weather music work".split()
    return [" ".join(pick.choices(words, k=pick.randint(8, 40))) for _ in range(n)]


def test_compression_tells_junk_from_prose():
    # Made-up junk: the same words in capitals with signs after each.
    samples = [x for t in _sentences(120) for x in ((t, 1), (t.upper().replace(" ", "!!$ "), 0))]
    model = quality.fit(samples[:160])
    scores = model.scores([t for t, _ in samples[160:]])
    assert np.mean((scores >= 0.5) == [bool(y) for _, y in samples[160:]]) > 0.95
    assert 0 <= model.scores([""])[0] <= 1
    assert quality.fit([("only good", 1)]).scores(["a", ""]).tolist() == [0.5, 0.5]


def test_gapped_insults_are_caught():
    # Made-up insulting sentences for the classifier to learn from.
    insults = ["idiot", "moron", "worthless"]
    clean = _sentences(300)
    samples = [x for i, t in enumerate(clean) for x in ((t, 0), (f"{t} {insults[i % 3]} {t}", 1))]
    model = toxicity.fit(samples[:500])
    scores = model.scores([t for t, _ in samples[500:]])
    assert np.mean((scores >= 0.5) == [bool(y) for _, y in samples[500:]]) > 0.95
    told = model.scores(["you are an i.d.i.o.t", "what an i d i o t", "such a morron", "the people read", ""])
    assert (told[:3] >= 0.5).all() and (told[3:] < 0.5).all()
    assert toxicity.fit([]).scores(["idiot", ""]).tolist() == [0, 0]


def test_examples_leave_out_null_and_contrary_labels(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, None, 0), (4, "d", 0)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 0), (4, None), (9, 1)], "doc_id long, quality int")
    assert examples(docs, labels, "quality", fold("doc_id", 3) >= 0, 10) == [("a", 1), ("", 0)]
    assert examples(docs, labels.limit(0), "quality", fold("doc_id", 3) >= 0, 10) == []


def test_toxic_words_of_any_script_are_told_apart():
    # Made up: random letters of each script, one random word of which marks toxic texts.
    for first, size, gap in ((0x430, 32, " "), (0x4E00, 2000, "")):
        pick = random.Random(first)
        word = lambda n: "".join(chr(first + pick.randrange(size)) for _ in range(n))
        length = 6 if gap else 2
        usual, insult = [word(length) for _ in range(300)], word(length)
        text = lambda bad: gap.join([*pick.choices(usual, k=12), *([insult] if bad else []), *pick.choices(usual, k=12)])
        model = toxicity.fit([(text(i % 2), i % 2) for i in range(600)])
        scores = model.scores([text(i % 2) for i in range(200)])
        assert ((scores >= 0.5) == np.arange(200) % 2).mean() > 0.95
