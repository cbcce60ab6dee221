import hashlib
import re
import zlib

from pyspark.sql import functions as F

from meterflow.llm import conversation_trie
from meterflow.llm.conversation_trie import branched_conversations

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _brute_force(rows):
    """Rebuilds every conversation in full and walks over all its prefixes."""
    turns = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=key):
        turns.setdefault(c, []).append((role or "", text or ""))
    members = {}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
        for d in range(len(rebuilt[c]) + 1):
            members.setdefault(rebuilt[c][:d], []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if rebuilt[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def _rows():
    """Made-up chats: shared openings, copies, repeated rows, nulls, an absent source and short ones."""
    rows = []
    for c in [*range(0, 27), 45, 46, 61]:
        for turn in range(c % 6 + (c % 7 == 0) * 3):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", f"turn {turn}  of {c % 3 if turn > 1 else 0}"))
    extra = [(3, None, None, None), (3, None, "user", "again"), (4, 0, "user", ""), (None, 1, "user", "lost"), (70, 5, "user", " \t\n")]
    return rows + extra + rows[:4]


DDL = "conv_id long, turn long, role string, text string"


def _save(spark, rows, folder):
    spark.createDataFrame(rows, DDL).withColumn("node", F.lit("x")).write.parquet(f"{folder}/conversations.parquet")
    return str(folder)


def _result(df):
    assert tuple(df.columns) == COLUMNS
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_trie_matches_brute_force(spark, tmp_path):
    assert _result(branched_conversations(spark, _save(spark, _rows(), tmp_path))) == _brute_force(_rows())


def test_long_conversation_cut_by_partitions(spark, tmp_path):
    rows = [(20, t, "user", f"word {t % 5}") for t in range(60)] + [(21, t, "user", f"word {t % 5}") for t in range(60)]
    assert _result(branched_conversations(spark, _save(spark, rows, tmp_path))) == _brute_force(rows)


def test_clashing_fingerprints_are_computed_anew(spark, tmp_path, monkeypatch):
    answers = iter([False, True])
    proven = conversation_trie._proven
    monkeypatch.setattr(conversation_trie, "_proven", lambda *tables: proven(*tables) and next(answers))
    assert _result(branched_conversations(spark, _save(spark, _rows(), tmp_path))) == _brute_force(_rows())
    assert next(answers, None) is None


def test_unequal_last_turns_are_noticed(spark):
    members = spark.createDataFrame([(1, b"n", 1), (1, b"n", 2), (1, b"m", 3)], "depth long, node binary, ref long")
    turns = spark.createDataFrame([(1, "user", "a"), (2, "user", "b"), (3, "user", "c")], "ref long, role string, text string")
    assert not conversation_trie._proven(members, turns)
    assert conversation_trie._proven(members, turns.withColumn("text", F.lit("a")))


def test_no_conversations(spark, tmp_path):
    assert _result(branched_conversations(spark, _save(spark, [], tmp_path))) == []
