"""Encoding in chunks gives the ids of the SentencePiece library, and decoding gives the text back."""

import functools
import os
import random

import sentencepiece

from driftwatch.llm import sentencepiece_scan
from driftwatch.llm.sentencepiece_scan import Pieces, boundary_states, compose, decode_ids, encode_texts, transfer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_in_any_chunks(spark, monkeypatch):
    monkeypatch.setattr(sentencepiece_scan, "BLOCK_CHUNKS", 3)
    rng = random.Random(9)
    texts = [None, "", " ", "  two  spaces ", "a" * 500, "日本語 é\n\t" * 40, " " * 99, "no-spaces-" * 60, "the end"]
    texts += ["".join(rng.choice("abcdeinthrs ,é日") for _ in range(rng.randrange(400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, "twice", 1)] * 2, "doc_id long, text string, chunk int")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = sorted((i, library.encode(t or "")) for i, t in [*enumerate(texts), (5, "twice"), (5, "twice")])
    for chunk in (40, 130, 1 << 16):
        found = decode_ids(encode_texts(docs, MODEL, chunk_chars=chunk), MODEL).collect()
        assert sorted((r.doc_id, r.ids) for r in found) == expected
        assert all(r.decoded == (texts[r.doc_id] or "") or r.doc_id == 5 for r in found)
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def test_chunks_may_be_joined_in_any_order():
    with open(MODEL, "rb") as file:
        pieces = Pieces(file.read())
    text = pieces.processor.normalize("internationalisation of unbelievable-looking words, " * 8)
    size = 2 * pieces.longest
    matrices = [transfer(pieces, text[max(0, at - size) : at + size], min(at, size)) for at in range(0, len(text), size)]
    assert len(matrices) > 4
    left = functools.reduce(compose, matrices)
    right = functools.reduce(lambda later, earlier: compose(earlier, later), reversed(matrices))
    middle = compose(compose(matrices[0], matrices[1]), functools.reduce(compose, matrices[2:]))
    assert left == right == middle
    # Joining blocks first and then looking into each block finds the same states.
    whole = boundary_states(matrices)
    blocks = boundary_states([functools.reduce(compose, matrices[:3]), functools.reduce(compose, matrices[3:])])
    assert whole == boundary_states(matrices[:3], *blocks[0]) + boundary_states(matrices[3:], *blocks[1])
