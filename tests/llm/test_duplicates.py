import random

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import linking
from meterflow.llm.near_documents import near_duplicates, one_of_each_group
from meterflow.llm.near_vectors import near_vectors
from meterflow.llm.nearest import nearest
from meterflow.llm.repeated_passages import COVER, PERIOD, without_repeated_passages, without_repeats


def _words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(n)]


def _documents():
    """Made-up texts: chains of small edits, copies in other case, short, blank and null ones."""
    rows = []
    for group in range(4):
        words = _words(group, 120)
        for step in range(5):
            words = words[: 7 + 20 * step] + [f"new{group}{step}"] + words[8 + 20 * step :]
            rows.append((10 * group + step, " ".join(words), "x"))
    return [*rows, (50, rows[0][1].upper(), "x"), (51, "", "x"), (52, None, None), (53, " \t", "x"), (54, "one two", "x"), (55, "One  two", "x"), (56, "é two", "x"), (50, rows[0][1].upper(), "x")]


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _smallest(ids, linked):
    found = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            found[a] = min([found[a], *(found[b] for b in ids if linked(a, b))])
    return found


def test_near_documents_match_brute_force(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    sets = {i: _set(t) for i, t, _ in rows}
    linked = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    want = _smallest(list(sets), linked)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id) for r in got)
    left = one_of_each_group(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(want.values())


def test_one_document_stays_without_unique_ids(spark):
    # Made up: copies without an id, a repeated row, and a group with and without ids.
    a, b, c = (" ".join(_words(seed, 30)) for seed in (11, 12, 13))
    rows = [(None, a), (None, a), (7, b), (7, b), (None, c), (9, c), (8, c)]
    left = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in left) == sorted([(a, None), (b, 7), (c, 8)])


def test_repeated_strings_match_brute_force(spark):
    passage = " ".join(_words(1, 60)) + " é"
    # Made up: one passage inside, across cuts, exactly as long as needed and one byte short; whole copies.
    texts = ["start " + passage + " end", passage[7:330] + "tail", "q" * 450, passage[:200], "z" + passage[100:299], "copy " * 60, "copy " * 60, "", None]
    raw = [(t or "").encode() for t in texts]
    strings = [r[i : i + 200] for r in raw for i in range(len(r) - 199)]
    often = {s for s in set(strings) if strings.count(s) > 1}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, r in enumerate(raw):
        gone = [any(r[a : a + 200] in often for a in range(max(0, p - 199), p + 1) if a + 200 <= len(r)) for p in range(len(r))]
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(r, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(r), sum(gone), runs, kept)
    cut = without_repeated_passages(docs.withColumn("rest", F.lit(1)))
    assert {r.doc_id: r.text for r in cut.collect()}[5] == "" and cut.columns == ["doc_id", "text", "rest"]
    assert without_repeats(docs.limit(0)).count() == 0


def test_the_cover_reaches_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def _vectors():
    """Made-up vectors: random ones, copies, near copies at known angles, and unusable ones."""
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(60, 16))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = [b + random_.normal(size=16) * 0.08 for b in base[:20]]
    rows = [*base, *near, base[0], base[0] * 3]
    return [(i, [float(x) for x in v]) for i, v in enumerate(rows)]


ODD_VECTORS = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0]), (205, [float("inf")] * 16)]


def test_vector_links_match_brute_force(spark):
    rows = _vectors()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = _smallest(range(len(rows)), lambda a, b: linked[a, b])
    got = near_vectors(spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) + len(ODD_VECTORS)
    for r in got:
        expected = (0, r.vec_id) if r.vec_id >= 200 else (linked[r.vec_id].sum(), want[r.vec_id])
        assert (r.n_links, r.component_id, r.kept) == (*expected, expected[1] == r.vec_id)


def test_nearest_match_brute_force(spark):
    rows = _vectors()
    table = spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 20 == 0, k=5, share=1.0).collect()
    vectors = np.array([v for _, v in rows])
    for q in range(0, len(rows), 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == order


def test_vectors_are_compared_within_their_width(spark):
    # Made up: two short vectors and two of another width, each pair alike.
    rows = [(1, [1.0, 0.0, 0.1]), (2, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.0, 0.1]), (4, [1.0, 0.0, 0.1, 0.0]), (5, [2.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
    found = nearest(table, F.col("vec_id") % 2 == 1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(1, 2), (3, 4)}


def test_all_of_a_few_vectors_are_found(spark):
    rows = _vectors()[:15]
    rows.append((15, [-x for x in rows[0][1]]))
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in got} == set(range(1, 16)) and max(got, key=lambda r: r["rank"]).vec_id == 15




def test_links_between_components_are_found_in_blocks(spark, monkeypatch):
    # Made up: sets just under and just over the limit, under keys that fill several blocks.
    pick = np.random.default_rng(5)
    sets = [set(range(40)) - set(pick.choice(40, 4, replace=False).tolist()) | {100 * i + 1000 + j for j in range(3)} for i in range(60)]
    sets += [{*s, 7000 + i} for i, s in enumerate(sets[:10])]
    rows = [(key, i, i // 2, len(s), sorted(s)) for key in (1, 2) for i, s in enumerate(sets)]
    monkeypatch.setattr(linking, "BLOCK", 8 * linking.LEAST)
    monkeypatch.setattr(linking, "WIDTH", 16)

    def content(table):
        lists = table["content"].combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        return lists.flatten().to_numpy(), counts, counts

    members = spark.createDataFrame(rows, "key long, node long, component long, weight long, content array<long>")
    found = [(r.a, r.b) for r in linking.links_in_blocks(members.select("key", "node", "component"), members.where("key = 1").drop("key", "component"), 75, content).collect()]
    linked = {(a, b) for a in range(70) for b in range(70) if a // 2 != b // 2 and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    want, got = (_smallest(range(70), lambda a, b, links=links: (a, b) in links or (b, a) in links) for links in (linked, set(found)))
    assert got == want and len(set(want.values())) > 5
    # Joined, not listed: no more rows than members of all blocks.
    assert len(found) <= 70 * 2 * 9
