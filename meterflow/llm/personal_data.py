"""E-mail addresses, network addresses, card and phone numbers in texts, by column functions alone.

Strict rules find what is certain. Beyond them, generous patterns propose further
spans, such as phone numbers without a country code, card numbers with a mistyped
digit and addresses written to escape machines. Boosted trees judge each proposal by
its form and by what stands around it, and those above its kind's threshold are added.

Everything about a text is worked out within its row, so nothing is shuffled. Patterns
never go back over what they have read, so the time grows in proportion to the text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.boosted_trees import Tree, fit_trees, log_odds, predict
from meterflow.llm.tables import documents, texts_of

KINDS = ("email", "ip", "card", "phone")

#: What a strict match of each kind looks like. A run of characters is tried from its start only.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What else may be one. Several proposals of a text may overlap.
_GENEROUS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:[\[(](?i:at)[\])]|(?<= )(?i:at)(?= )|@) ?[A-Za-z0-9-]{1,63}+"
    r"(?: ?(?:[\[(](?:dot|Dot|DOT)[\])]|(?<= )(?:dot|Dot|DOT)(?= )) ?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+(?!:)",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9])",
}
#: Signs without which a text has no match of a pattern; most texts need no further look.
_NEEDS = {
    _STRICT["email"]: ("@",),
    _STRICT["ip"]: (".",),
    _STRICT["phone"]: ("+",),
    _GENEROUS["email"]: ("dot", "Dot", "DOT"),
    _GENEROUS["ip"]: (":",),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words that announce personal data, and words that announce other numbers, in four languages.
_TELLS = r"(?i)\b(?:tel|t[eé]l[eé]\w*|phone|call|fax|mobile?|m[oó]vil|handy|card|visa|carte|karte|tarjeta|ip|host|mail|contact\w*)\W*$"
_DENIES = r"(?i)(?:\b(?:order|invoice|isbn|version|ref|id|total|sum|no|nr|rechnung|facture|pedido)|[$€£=#])\W*$"

#: Matches whose lengths are added up together.
_TOGETHER = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda sum_, x: sum_ + x)


def _located(text: Column, pattern: str) -> Column:
    """The matches of a pattern from left to right: start, end, what was found and what stands around it.

    Positions count code points. They are sums over what lies before, added up in two
    steps so that texts with very many matches take no quadratic time.
    """

    def place(cut: Column) -> Column:
        steps = F.transform(cut["found"], lambda x, i: F.length(x) + F.length(cut["gaps"][i]))
        return _let(steps, lambda steps: _let(sums(steps), lambda before: spans(cut, steps, before)))

    def sums(steps: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor(F.size(steps) / _TOGETHER).cast("int"))
        blocks = F.transform(firsts, lambda b: _total(F.slice(steps, b * _TOGETHER + 1, _TOGETHER)))
        return _let(blocks, lambda blocks: F.transform(firsts, lambda b: _total(F.slice(blocks, 1, b))))

    def spans(cut: Column, steps: Column, before: Column) -> Column:
        def span(found: Column, i: Column) -> Column:
            block = F.floor(i / _TOGETHER).cast("int")
            rest = _total(F.slice(steps, block * _TOGETHER + 1, i % _TOGETHER))
            start = before[block] + rest + F.length(cut["gaps"][i])
            return F.struct(
                start.alias("start"),
                (start + F.length(found)).alias("end"),
                found.alias("found"),
                F.right(cut["gaps"][i], F.lit(24)).alias("before"),
                F.left(cut["gaps"][i + 1], F.lit(4)).alias("after"),
            )

        return F.transform(cut["found"], span)

    def placed(found: Column) -> Column:
        cut = F.struct(F.split(text, pattern, -1).alias("gaps"), found.alias("found"))
        return F.when(F.size(found) > 0, _let(cut, place)).otherwise(F.array())

    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    signs = _NEEDS.get(pattern)
    possible = reduce(Column.__or__, map(text.contains, signs)) if signs else text.rlike("[0-9]{3}")
    return F.when(possible, found).otherwise(F.array())


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a strict match must fulfil besides its form."""

    def check(span: Column) -> Column:
        found = span["found"]
        if kind == "ip":
            return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if kind == "card":
            return F.length(_digits(found)).between(14, 19) & _luhn(_digits(found))
        if kind == "phone":
            return F.length(_digits(found)).between(10, 15)
        return F.lit(True)

    return check


def _features(kind: str, span: Column) -> list[Column]:
    """Yes-or-no answers about a proposal's form and surroundings."""
    digits = _digits(span["found"])
    return [
        *(F.lit(kind == k) for k in KINDS),
        span["before"].rlike(r"(?:^|[\s(\[|:,;>])$"),
        span["after"].rlike(r"^(?:$|[\s)\]|:,;!?<*$#&%]|\.(?:\s|$))"),
        span["before"].rlike(_TELLS),
        span["before"].rlike(_DENIES),
        span["before"].rlike(r"[+0-9][ .-]?$"),
        span["found"].rlike("[ ()-]"),
        digits.rlike(r"([0-9])\1{5}"),
        F.length(digits).between(9, 12),
        _luhn(digits),
    ]


def example_lines(each: int = 30, seed: int = 5) -> list[tuple[str, int]]:
    """Made-up lines with one proposal each, labelled 1 if it is personal data.

    In the patterns, ``9`` stands for any digit, ``f`` for a hexadecimal one and ``w`` for a word.
    """
    forms = {
        1: ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "(999) 999-9999", "999-999-9999",
            "09999 999 9999", "w at w dot w", "w (at) w (dot) w", "w[at]w[dot]w", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"],
        0: ["0.9999999999999999", "ff9999999999999999ff", "0000000000000000", "9999999999999999.99", "9999-9999-9999-9999-w",
            "w/999-999-9999", "999.999.999,99", "99-999-999.9", "000-000-0000", "+9 (999) 999-9999", "x:ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"],
    }
    around = {1: ["w w {} w", "{}", "w, {}.", "phone: {}", "card {} w", "w | {} | w", "w mail {}"], 0: ["w w {} w", "{}", "w, {}."]}
    denied = ["order {}", "ISBN {}", "id={}", "invoice no. {} w", "version {}", "total $ {}"]
    pick = random.Random(seed)
    signs = {
        "9": lambda: pick.choice("123456789"),
        "f": lambda: pick.choice("0123456789abcdef"),
        "w": lambda: "".join(pick.choices("abcdeghiklmnoprstu", k=pick.randrange(2, 8))),
    }
    pairs = [(form, around[label], label) for label, some in forms.items() for form in some]
    pairs += [(form, denied, 0) for form in forms[1][:6]]
    return [
        (re.sub("[9fw]", lambda sign: signs[sign.group()](), pick.choice(frames).format(form)), label)
        for form, frames, label in pairs
        for _ in range(each)
    ]


def fit_selection(
    spark: SparkSession, lines: Iterable[tuple[str, int]], precision: float = 0.95
) -> tuple[list[Tree], dict[str, float]]:
    """Boosted trees and, for each kind, the log odds from which on a proposal is selected.

    Every other line is held out from the trees. A threshold is the lowest at which
    the held-out proposals selected are right with the given ``precision``.
    """
    table = spark.createDataFrame([(i, text, label) for i, (text, label) in enumerate(lines)], "i long, text string, label int")
    rows = []
    for kind, pattern in _GENEROUS.items():
        found = table.select("i", "label", F.explode(_located(F.col("text"), pattern)).alias("span"))
        rows += found.select("i", "label", F.lit(kind), *_features(kind, F.col("span"))).collect()
    rows.sort()
    features = np.array([r[3:] for r in rows], dtype=float)
    labels, kinds, held_out = (np.array(x) for x in zip(*((r[1], r[2], r[0] % 2 == 1) for r in rows)))
    trees = fit_trees(features[~held_out], labels[~held_out])
    scores = predict(trees, features)
    thresholds = {}
    for kind in KINDS:
        own = held_out & (kinds == kind)
        steps = sorted(set(scores[own]), reverse=True)
        right = [t for t in steps if labels[own & (scores >= t)].mean() >= precision]
        thresholds[kind] = float(min(right)) - 1e-9 if right else float("inf")
    return trees, thresholds


def find_personal_data(docs: DataFrame, lines: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """Where each text holds personal data.

    Returns ``doc_id`` and two lists of spans, ``certain`` (what the strict rules find)
    and ``spans`` (those and the selected proposals), each with ``start``, ``rank`` (of
    its kind), ``end`` and ``kind``, in this order. Positions count code points from 0,
    ends excluded. Spans may overlap. ``lines`` are labelled examples to learn the
    selection from; without them, made-up ones are used.

    A null or empty text has no spans; equal rows give equal rows, and other columns
    are ignored. Texts of any length are searched whole. An empty table gives none.
    """
    trees, thresholds = fit_selection(docs.sparkSession, example_lines() if lines is None else lines)
    text = F.col("text")

    def as_spans(kind: str, found: Column) -> Column:
        return F.transform(
            found, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("rank"), s["end"], F.lit(kind).alias("kind"))
        )

    def proposed(kind: str) -> Column:
        spans = _located(text, _GENEROUS[kind])
        return F.filter(spans, lambda s: log_odds(trees, _features(kind, s)) >= thresholds[kind])

    certain = [as_spans(kind, F.filter(_located(text, _STRICT[kind]), _valid(kind))) for kind in KINDS]
    selected = [as_spans(kind, proposed(kind)) for kind in KINDS]
    # Exploding one element keeps Spark from searching anew for each use of a result.
    found = F.array(F.struct(F.concat(*certain).alias("certain"), F.concat(*selected).alias("selected")))
    return (
        texts_of(docs)
        .select("doc_id", F.explode(found).alias("found"))
        .select(
            "doc_id",
            F.array_sort("found.certain").alias("certain"),
            F.array_sort(F.array_union("found.certain", "found.selected")).alias("spans"),
        )
    )


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many spans of each kind the strict rules find, their digest, and all spans."""
    found = find_personal_data(documents(spark, folder))
    def n_spans(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(_written("certain").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(n_spans, KINDS), digest, _written("spans").alias("spans"))
