import json
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from meterflow.llm import byte_pairs
from meterflow.llm.byte_pairs import PATTERN, ByteLevelBPE, merge_by_rank, read_ranks
from meterflow.llm.packing import pack_documents, pack_lengths
from meterflow.llm.token_files import TokenFiles, decode_levels, encode_levels, stored_documents, token_at, write_token_files
from meterflow.llm.word_cache import ID_TYPE, WordCache, plain_words, tokenizer_cache, tokenizer_file

# Made up: odd white space, marks, scripts, spelled-out special tokens and long runs.
TEXTS = [
    "", " ", "a", "two  spaces", " \n lead", "trail \n", "tab\there's one", "x" * 3000, "é é 漢字 😀",
    "<|endoftext|> is text", "a\x00b \x00 c", "\x1c \x1c.", "\x85 \xa0b", "İstanbul ΣΑΣ", "1234 5.6 !!! ???", "the cat " * 700,
]
ROWS = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (99, None, None), (None, "no id", "x")]
COLUMNS = "doc_id long, text string, start string"


def _ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    path = tokenizer_file(name)
    with open(path, encoding="utf-8") as f:
        cache = tokenizer_cache(f.read())
    for _ in range(2):
        assert [np.frombuffer(x, ID_TYPE).tolist() for x in cache.encode(TEXTS)] == [_ids(path, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_runs_of_letters_are_merged_once(name):
    path = tokenizer_file(name)
    with open(path, encoding="utf-8") as f:
        encode = plain_words(f.read())
    # Made up: words that differ in their sign only, in case, and in letters of two bytes.
    words = ["water", "water.", "Water,", "ÀÖØöøÿß!", "élève", "naïve?", "x", "Zz;", "WATER:", "unbelievably"]
    assert [np.frombuffer(x, ID_TYPE).tolist() for x in encode(words)] == [_ids(path, " " + w) for w in words]


def test_other_tokenizers_have_no_ready_made_pieces():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    assert plain_words(json.dumps(json.loads(definition) | {"normalizer": {"type": "NFD"}})) is None


@pytest.mark.parametrize("lengths", [[1], [4096, 5000, 3], [3000] * 50, list(range(1, 400))])
def test_packing_covers_every_token_once_without_padding(lengths):
    pieces = pack_lengths(np.array(lengths), 4096)
    for place, end in ((0, dict(enumerate(lengths))), (3, {})):
        spans = {}
        for document, start, length, sequence, offset in pieces:
            spans.setdefault((document, sequence)[place == 3], []).append((start, offset)[place == 3 :][:1] + (length,))
        for key, own in spans.items():
            at = 0
            for start, length in sorted(own):
                assert start == at
                at += length
            assert at == end[key] if place == 0 else at & (at - 1) == 0 and at <= 4096


def test_packed_pieces_hold_the_documents_ids(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame(ROWS, COLUMNS)
    pieces = pack_documents(docs, path, end_id=2, window=64).collect()
    assert sum(p.length for p in pieces) == sum(len(_ids(path, t or "")) + 1 for _, t, _ in ROWS)
    own = sorted((p.start, p.ids) for p in pieces if p.doc_id == 15)
    assert np.frombuffer(b"".join(x for _, x in own), ID_TYPE).tolist() == [*_ids(path, TEXTS[15]), 2]
    assert all(p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length for p in pieces)
    assert pack_documents(docs.limit(0), path, end_id=2).count() == 0


def test_levels_give_any_token_by_position():
    for ids in ([], [7], [300], list(range(0, 70_000, 13)), [2**32 - 1, 0, 65_536] * 400):
        chunks, continued, ranks = encode_levels(np.array(ids, dtype=np.uint32))
        assert decode_levels(chunks, continued, len(ids)).tolist() == ids
        assert [token_at(chunks, continued, ranks, i) for i in range(0, len(ids), 11)] == ids[::11]


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(ROWS, COLUMNS), str(tmp_path / "f"), path, end_id=2)
    files = TokenFiles(spark, str(tmp_path / "f"))
    read = sorted(files.documents().collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, 0, 1, 2, 3, 3, *range(4, 16), 99]
    at = 0
    for row in read:
        text = "no id" if row.doc_id is None else dict((i, t) for i, t, _ in ROWS)[row.doc_id] or ""
        assert (row.start, np.frombuffer(row.ids, ID_TYPE).tolist()) == (at, [*_ids(path, text), 2])
        at += row.n_tokens
    wanted = spark.createDataFrame([(15, 3), (15, 10**6), (4, 0)], "doc_id long, position long")
    ids = {(r.doc_id, r.position): r.token_id for r in files.tokens_at(wanted).collect()}
    assert ids == {(15, 3): _ids(path, TEXTS[15])[3], (15, 10**6): None, (4, 0): _ids(path, TEXTS[4])[0]}


def test_stored_ids_are_read_back_by_one_python_step(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    stored = stored_documents(spark, str(tmp_path))
    path = tokenizer_file("byte_bpe_50k.json")
    want = {i: zlib.crc32(np.array([*_ids(path, t), 2], ID_TYPE).tobytes()) for i, t in rows}
    assert {r.doc_id: r.ids_crc32 for r in stored.collect()} == want
    assert stored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_backtracking_reproduces_merges_and_text():
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    bpe = ByteLevelBPE(ranks)
    for piece in (b"unbelievably", b"aaaaaaa", "überraschung".encode(), b"\xff\x00\xfe", b" thththeratat"):
        assert bpe.encode_piece(piece) == merge_by_rank(piece, ranks)
    assert [bpe.decode(x).decode() for x in bpe.encode(TEXTS)] == TEXTS


def test_caches_forget_and_stay_exact():
    seen = []
    cache = WordCache(lambda parts: (seen.extend(parts), [p.encode() for p in parts])[1], max_bytes=2000)
    texts = [f"one two three{i}" for i in range(20)] + ["x" * 5000, " \n a  b"]
    for text in texts:
        assert cache.encode([text, text]) == [text.encode()] * 2
        assert cache._held <= 2000
    assert seen.count(" two") > 1


def test_whole_texts_have_the_ids_of_tiktoken():
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [np.frombuffer(x, ID_TYPE).tolist() for x in ByteLevelBPE(ranks).encode(TEXTS)]
    assert ids == [plain.encode_ordinary(text) for text in TEXTS]


def test_new_neighbours_are_judged_without_merging_their_bytes_again(monkeypatch):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    bpe = ByteLevelBPE(ranks)
    merged = []
    monkeypatch.setattr(byte_pairs, "merge_by_rank", lambda piece, *rest: merged.append(piece) or merge_by_rank(piece, *rest))
    syllables = ["th", "ing", "er", "on", "sh", "at", "ble", "wh"]
    # Made-up words: every order of three syllables.
    words = [a + b + c for a in syllables for b in syllables for c in syllables]
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = " ".join(words)
    assert np.frombuffer(bpe.encode([text])[0], ID_TYPE).tolist() == plain.encode_ordinary(text)
    assert len(merged) == len(set(merged)) and all(piece in ranks for piece in merged)
