"""Archives, chat windows and token files give back what was written to them."""

import hashlib
import io
import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftwatch.llm import chat_format, warc
from driftwatch.llm.chat_format import choose_windows, format_conversations, parse_window, read_conversations
from driftwatch.llm.perfect_hash import PerfectHash
from driftwatch.llm.token_store import WordEncoder, find_tokens, read_tokens, write_tokens


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_round_trip(spark):
    big = "".join(random.Random(1).choice("abcé\r\n") for _ in range(700_000))
    html = {1: "<p>a</p>", 2: None, 3: "", 4: "<p>a</p>", 5: big, 6: "x\r\n\r\ny", 7: "<p>a</p>"}
    rows = [(i, f"http://h/ {i}\n" if i % 2 else None, h, "x") for i, h in html.items()] + [(1, "u", "<p>a</p>", "x"), (None, None, "<p>a</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(pages, archive_bytes=1000)
    found = [r.asDict() for r in warc.read_archives(archives).collect()]
    assert len(found) == len(rows) and all(r["valid"] for r in found)
    by_page = {r["page"]: r for r in found}
    assert {p: r["refers_to"] for p, r in by_page.items() if r["record_type"] == "revisit"} == {"4": "1", "7": "1", "3": "2", "": "1"}
    for i, text in html.items():
        data, row = (text or "").encode(), by_page[str(i)]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == warc._digest(data)
        assert row["payload"] == (None if row["record_type"] == "revisit" else data)
    longer = warc.read_archives(warc.write_archives(pages, least_bytes=1)).collect()
    assert [r.record_type for r in longer if r.payload_bytes == 0] == ["response"] * 2
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_reader_notices_damage():
    # Deliberately damaged records, made up for this test.
    record = warc.encode_record("1", "u", b"hello", None, "2020-01-01T00:00:00Z")
    plain = zlib.decompress(record, 31)
    changed = zlib.compressobj(6, zlib.DEFLATED, 31)
    changed = changed.compress(plain.replace(b"hello", b"hallo")) + changed.flush()
    assert [r["valid"] for r in warc.read_records(io.BytesIO(record + changed + record))] == [True, False, True]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_conversations_round_trip(spark):
    # Invented chat turns, with the template's own marks inside.
    rng = random.Random(2)
    odd = ["\\### Assistant: </turn> ok", "", None, "### user: hi</turn>\n", "a\\", "<", "word " * 900, "é\n\\</turn>"]
    rows = []
    for conv in range(12):
        for turn in range([1, 2, 30, 60][conv % 4]):
            role = "system" if turn == 0 and conv % 3 == 0 else rng.choice(["user", "assistant", None, "a:b"])
            rows.append((conv, turn, role, rng.choice(odd + ["some words here"] * 6), 1))
    rows += [(3, 0, "user", "same", 1)] * 2 + [(None, None, "assistant", "no id", 1)]
    data = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int").repartition(4)
    windows = format_conversations(data, _tokenizer("byte_bpe_50k.json"), budget=200, history=60)
    found = {r.conv_id: r for r in read_conversations(windows).collect()}
    expected = {}
    for conv, turn, role, text, _ in rows:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        turns.sort()
        said = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    for row in windows.collect():
        new = [role for role, _ in parse_window(row.text)[row.n_repeated :] if role != "system"]
        assert row.n_tokens <= 200 or len(new) <= 1
    assert windows.where("window > 0").count() > 5
    assert read_conversations(format_conversations(data.limit(0), _tokenizer("byte_bpe_50k.json"))).count() == 0


def _in_blocks(turns, block_chars, monkeypatch):
    monkeypatch.setattr(chat_format, "BLOCK_CHARS", block_chars)
    open_, windows = chat_format._Conversation(lambda texts: [len(t) // 5 for t in texts], budget=30, history=10), []
    for turn in turns:
        if open_.full():
            windows += open_.windows(complete=False)
        open_.add(*turn)
    return windows + list(open_.windows(complete=True))


def test_windows_do_not_depend_on_the_block_size(monkeypatch):
    # Invented turns, some of which exceed a window's budget alone.
    said = [("user", str(i) * (1 + 90 * (i % 9 == 4))) for i in range(60)]
    for turns in ([("system", "s"), *said], said, [("system", "s")], said[:1]):
        whole = _in_blocks(turns, 1 << 22, monkeypatch)
        assert [t for w in whole for t in parse_window(w["text"])[w["n_repeated"] :]] == turns
        for block_chars in (1, 7, 40, 300):
            assert _in_blocks(turns, block_chars, monkeypatch) == whole


def test_windows_share_limited_history():
    assert choose_windows([10, 10, 10, 10, 10], 30, 10, 0, 0) == [(0, 0, 3), (2, 3, 5)]
    assert choose_windows([5, 100, 5], 30, 10, 0, 0) == [(0, 0, 1), (1, 1, 2), (2, 2, 3)]


def test_token_files_round_trip(spark):
    rng = random.Random(4)
    words = ["The", "don't", "naïve", "12", "x<|endoftext|>y", "日本語", "á", " ", "ΣΑΣ", "́b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(60)] + [None, " \n", "many words " * 60_000]
    docs = spark.createDataFrame([(i * 7 - 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(5)
    store = write_tokens(docs, _tokenizer("word_bpe_49k.json"), end_id=2, part_keys=20)
    found = sorted(read_tokens(store, docs).collect())
    tokenizer, start = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0
    assert len(found) == len(texts) and store.parts > 1
    for row, text in zip(found, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.ids == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    strangers = spark.range(100_000, 101_000).toDF("doc_id")
    assert find_tokens(store, strangers).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, text string")
    again = read_tokens(write_tokens(repeated, _tokenizer("word_bpe_49k.json"), 2), repeated.distinct().select("doc_id").distinct())
    assert sorted((r.doc_id or 0, r.n_tokens, r.start) for r in again.collect()) == [(0, 2, 0), (1, 4, 2)]
    assert read_tokens(write_tokens(docs.limit(0), _tokenizer("word_bpe_49k.json"), 2), docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
        keys = np.unique(keys)
        assert np.array_equal(np.sort(PerfectHash.build(keys).numbers(keys)), np.arange(len(keys)))


def test_words_have_the_ids_that_the_whole_tokenizer_gives():
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, encoder, rng = Tokenizer.from_str(content), WordEncoder(content, "<u4"), random.Random(6)
    assert len(encoder._marks) > 20
    words = ["".join(rng.choice("abcdefghij'.,-;é9Z<|") if rng.random() < 0.2 else rng.choice("etaoinshrdlu") for _ in range(rng.randrange(1, 12))) for _ in range(5000)]
    words += [letters + mark for letters in ("a", "word", "don") for mark in ("", *string.punctuation, "'s", "'t", "..", ",,", "'ll")]
    for word in words:
        assert encoder.encode(word.encode()) == np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word
