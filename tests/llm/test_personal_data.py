import hashlib
import random
import re

from pyspark.sql import functions as F

from meterflow.llm.personal_data import KINDS, documents_with_personal_data, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _plain(text):
    """The strict rules, written with backtracking patterns."""
    spans = [
        (m.start(), KINDS.index(kind), m.end(), kind)
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if _valid(kind, m.group())
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def _texts():
    """Made-up texts: random strings of signs that the rules care about, and made-up personal data."""
    pick = random.Random(8)
    signs = ["1", "23", "255", "256", "0", ".", ".", "@", "-", " ", "+", "(", ")", "a.b", "x", "é", "😀", "\n", "_", "%"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(60))) for _ in range(1500)]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "5500005555555559", "41111111111111112222"]
    return [
        *texts,
        *(f"😀 {card}, {card}" for card in cards),
        "a@b.c_d@e.f x@y@z.org",
        "10.0.0.1 " * 1500 + "+49 (30) 1234 5678",
        "9" * 5000,
        "word" * 9000 + "@x",
        "",
        None,
    ]


def test_strict_rules_match_plain_patterns(spark, tmp_path):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([*rows, rows[-3]], "doc_id long, text string").withColumn("spans", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = documents_with_personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        want = _plain(rows[row.doc_id][1])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), rows[row.doc_id][1]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in want) for k in KINDS]
        assert set(want) <= set(row.spans.split(",")) | {""}


def test_proposals_are_told_from_other_numbers(spark):
    # Made up: personal data that the strict rules miss, and numbers that are none.
    card = next(x for x in (f"453957876362148{d}" for d in range(10)) if not _luhn(x))
    missed = [f"thes {card} wher", "call (030) 555-0199 now", "write to joan (at) mail (dot) example", f"{card} {card} x"]
    harmless = ["pi is 3.1415926535897932", 'token = "9f1234567890123456aa"', f"order {card}", "look at the dot", "in 1999-2000 and 2001", "0000000000000000", "+1 (030) 555-0199"]
    docs = spark.createDataFrame(list(enumerate(missed + harmless)), "doc_id long, text string")
    more = {r.doc_id: len(r.spans) - len(r.certain) for r in find_personal_data(docs).collect()}
    assert [bool(more[i]) for i in range(len(more))] == [True] * len(missed) + [False] * len(harmless)
    assert find_personal_data(docs.limit(0)).count() == 0
