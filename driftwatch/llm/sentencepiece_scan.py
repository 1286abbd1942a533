"""SentencePiece BPE encoding in which one giant document can occupy many tasks.

A sequence of pieces is the BPE encoding of a text exactly if every two
neighbours are the encoding of their own concatenation.  Encoding is thus a
walk over states (end of a piece, piece), and which states can follow which is
a matrix over (max, +) whose entries are 0 or minus infinity.  Every chunk of
a giant document yields the matrix from the states before its first character
to those before its end.  The matrices are combined in order, which fixes the
one state at each boundary that the encoding passes; every chunk is then
traced back on its own.  Other documents are encoded whole.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import Workspace, text_key

CHUNK_CHARS = 1 << 16
# So many neighbouring chunks are joined by one task.
BLOCK_CHUNKS = 64
SPACE_MARK = "▁"
_CACHED_WORDS = 1 << 20
# A word with the marks before it; no piece continues from a word into a mark.
_SEGMENT = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")

_CHUNK = pa.schema([("row_no", pa.int64()), ("chunk", pa.int32()), ("begin", pa.int32()), ("text", pa.string())])

# A state: how far before the boundary its piece ends, and the piece.
State = tuple[int, str]


class Pieces:
    """A SentencePiece BPE model applied to normalised text."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self._plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [p.piece for p in proto.pieces]
        if proto.trainer_spec.model_type != 2 or any(SPACE_MARK in n.lstrip(SPACE_MARK) for n in names):
            raise ValueError("the model must be a BPE model whose pieces do not reach across words")
        self.longest = max(map(len, names))
        # What each id stands for; pieces of type 6 are single bytes, those of types 2 and 3 stand for nothing.
        self.spelled = [
            bytes([int(p.piece[3:-1], 16)]) if p.type == 6 else b"" if p.type in (2, 3) else p.piece.replace(SPACE_MARK, " ").encode()
            for p in proto.pieces
        ]
        self._names, self._packed, self._joins, self._whole = set(names), {}, {}, {}

    def ids(self, text: str) -> list[int]:
        """Ids of a stretch of normalised text, without a mark added in front."""
        return self._plain.encode(text.replace(SPACE_MARK, " "))

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids of a normalised text, word by word."""
        words, packed = _SEGMENT.findall(text), self._packed
        if len(packed) > _CACHED_WORDS:
            packed.clear()
        new = [word for word in set(words) if word not in packed]
        if new:
            encoded = self._plain.encode([w.replace(SPACE_MARK, " ") for w in new], num_threads=1)
            packed.update((word, np.array(ids, "<i4").tobytes()) for word, ids in zip(new, encoded))
        return b"".join([packed[word] for word in words])

    def is_piece(self, text: str) -> bool:
        """Whether the encoding of ``text`` is one piece, or one character spelled in bytes."""
        if text not in self._whole:
            self._whole[text] = len(text) == 1 or (text in self._names and len(self.ids(text)) == 1)
        return self._whole[text]

    def follows(self, first: str, second: str) -> bool:
        """Whether the two pieces stay apart when they are neighbours."""
        if not first:
            return True
        pair = (first, second)
        if pair not in self._joins:
            if len(self._joins) > _CACHED_WORDS:
                self._joins.clear()
            self._joins[pair] = self.ids(first + second) == self.ids(first) + self.ids(second)
        return self._joins[pair]


def entry_states(pieces: Pieces, text: str, begin: int) -> list[State]:
    """Every state that could lie right before position ``begin``; the empty piece at the start of a document."""
    if begin == 0:
        return [(0, "")]
    found = []
    for back in range(min(pieces.longest, begin)):
        end = begin - back
        for start in range(max(0, end - pieces.longest), end):
            if pieces.is_piece(text[start:end]):
                found.append((back, text[start:end]))
    return found


def reach(pieces: Pieces, text: str, begin: int, entries: list[State]) -> list[dict[str, tuple[int, int, str]]]:
    """For each position from ``begin`` - ``longest`` on: piece ending there -> (entries as bits, previous position, its piece)."""
    first = max(0, begin - pieces.longest)
    states: list[dict] = [{} for _ in range(first, len(text) + 1)]
    for bit, (back, piece) in enumerate(entries):
        states[begin - back - first][piece] = (1 << bit, -1, "")
    end = begin
    while end < len(text):
        at = states[end - first]
        # Between words all states behave alike: take the next word in one step.
        if end > begin and at and text[end] == SPACE_MARK != text[end - 1]:
            word = _SEGMENT.match(text, end)
            if word.end() < len(text) - pieces.longest:
                bits = functools.reduce(int.__or__, (bits for bits, _, _ in at.values()))
                states[word.end() - first][word[0]] = (bits, end, next(iter(at)))
                end = word.end()
                continue
        end += 1
        for start in range(max(first, end - pieces.longest), end):
            before = states[start - first]
            if before and pieces.is_piece(piece := text[start:end]):
                bits, previous = 0, ""
                for name, (mask, _, _) in before.items():
                    if pieces.follows(name if len(name) <= pieces.longest else name[-1], piece):
                        bits, previous = bits | mask, name
                if bits:
                    states[end - first][piece] = (bits, start, previous)
    return states


def transfer(pieces: Pieces, text: str, begin: int) -> dict:
    """The chunk's matrix: its entry states, and for each exit state the entries that lead to it, as bits."""
    entries = entry_states(pieces, text, begin)
    states = reach(pieces, text, begin, entries)
    exits = [
        (back, piece, bits)
        for back in range(min(pieces.longest, len(text) - begin))
        for piece, (bits, _, _) in states[len(states) - 1 - back].items()
    ]
    return {"entries": entries, "exits": exits}


def compose(first: dict, second: dict) -> dict:
    """The matrix of two neighbouring stretches as one; the order in which stretches are joined makes no difference."""
    reached = {(back, piece): bits for back, piece, bits in first["exits"]}
    through = [reached.get(tuple(state), 0) for state in second["entries"]]
    exits = []
    for back, piece, bits in second["exits"]:
        led = functools.reduce(int.__or__, (earlier for i, earlier in enumerate(through) if bits >> i & 1), 0)
        if led:
            exits.append((back, piece, led))
    return {"entries": first["entries"], "exits": exits}


def boundary_states(matrices: list[dict], before: State = (0, ""), last: State | None = None) -> list[tuple[State, State]]:
    """The state before and the last state within each stretch, on the one path between the two given states.

    Without ``last`` the path ends where the text does.
    """
    joined = list(accumulate(matrices, compose))
    start = 1 << [tuple(state) for state in matrices[0]["entries"]].index(before)
    state = last or next((back, piece) for back, piece, bits in joined[-1]["exits"] if back == 0 and bits & start)
    path = []
    for matrix, earlier in zip(matrices[:0:-1], joined[-2::-1]):
        live = {(back, piece) for back, piece, bits in earlier["exits"] if bits & start}
        bits = next(bits for back, piece, bits in matrix["exits"] if (back, piece) == state)
        middle = next(tuple(entry) for i, entry in enumerate(matrix["entries"]) if bits >> i & 1 and tuple(entry) in live)
        path.append((middle, state))
        state = middle
    return [(before, state), *reversed(path)]


def trace(pieces: Pieces, text: str, begin: int, before: State, last: State) -> bytes:
    """Packed ids of the pieces after state ``before`` up to state ``last``."""
    states, first = reach(pieces, text, begin, [before]), max(0, begin - pieces.longest)
    end, piece, found = len(text) - last[0], last[1], []
    while True:
        _, previous, name = states[end - first][piece]
        if previous < 0:
            break
        found.append(piece)
        end, piece = previous, name
    # Whole words stand side by side and are encoded together; single pieces stand for themselves.
    packed = []
    found.reverse()
    follower = [*found[1:], ""]
    is_word = lambda at: found[at][0] == SPACE_MARK == follower[at][:1] or not pieces.is_piece(found[at])
    for words, run in groupby(range(len(found)), is_word):
        if words:
            packed.append(pieces.encode("".join(found[at] for at in run)))
        else:
            packed += [np.array(pieces.ids(found[at]), "<i4").tobytes() for at in run]
    return b"".join(packed)


@functools.lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_texts(
    docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``row_key``, ``ids`` of every whole text, equal to what the SentencePiece library returns.

    Texts of more than ``chunk_chars`` characters are encoded by several tasks.
    A null text is empty and has no ids.
    """
    work = Workspace(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("row_key"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    giant = F.length("text") > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            packed = [pieces.encode(pieces.processor.normalize(t)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(packed)], ["doc_id", "row_key", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = pieces.processor.normalize(text.as_py())
                for number, begin in enumerate(range(0, len(whole), chunk_chars)):
                    # Entry states need the characters that their pieces cover.
                    context = min(begin, 2 * pieces.longest)
                    chunk = whole[begin - context : begin + chunk_chars]
                    yield pa.RecordBatch.from_pylist([{"row_no": row, "chunk": number, "begin": context, "text": chunk}], _CHUNK)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            found = [json.dumps(transfer(pieces, t, b)) for b, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["row_no", "chunk", "matrix"])

    def join_block(group: pd.DataFrame) -> pd.DataFrame:
        joined = functools.reduce(compose, map(json.loads, group.sort_values("chunk")["matrix"]))
        return group[["row_no", "block"]].head(1).assign(matrix=json.dumps(joined))

    def block_ends(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        ends = boundary_states([json.loads(m) for m in group["matrix"]])
        return group[["row_no", "block"]].assign(ends=[json.dumps(e) for e in ends])

    def chunk_ends(group: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        before, last = map(tuple, json.loads(ends["ends"].iloc[0]))
        states = boundary_states([json.loads(m) for m in group["matrix"]], before, last)
        return group[["row_no", "chunk"]].assign(states=[json.dumps(s) for s in states])

    def trace_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            packed = []
            for row in batch.to_pylist():
                before, last = map(tuple, json.loads(row["states"]))
                packed.append(trace(pieces, row["text"], row["begin"], before, last))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(packed)], ["row_no", "chunk", "ids"])

    usual = rows.where(~giant).mapInArrow(encode, f"doc_id {kind}, row_key long, ids array<int>")
    giants = work.store(rows.where(giant).withColumn("row_no", F.monotonically_increasing_id()), "giants")
    chunks = giants.select("row_no", "text").mapInArrow(cut, "row_no long, chunk int, begin int, text string")
    chunks = work.store(chunks.repartition("row_no", "chunk"), "chunks")
    states = chunks.repartition("row_no", "chunk").mapInArrow(matrices, "row_no long, chunk int, matrix string")
    # Blocks of chunks are joined in parallel, then the blocks of each document; the way back is parallel again.
    states = work.store(states.withColumn("block", F.expr(f"chunk div {BLOCK_CHUNKS}")), "matrices")
    blocks = states.groupBy("row_no", "block").applyInPandas(join_block, "row_no long, block long, matrix string")
    ends = blocks.groupBy("row_no").applyInPandas(block_ends, "row_no long, block long, ends string")
    states = states.groupBy("row_no", "block").cogroup(ends.groupBy("row_no", "block")).applyInPandas(
        chunk_ends, "row_no long, chunk int, states string"
    )
    traced = chunks.join(states, ["row_no", "chunk"]).select("row_no", "chunk", "begin", "text", "states")
    parts = traced.mapInArrow(trace_back, "row_no long, chunk int, ids array<int>")
    parts = parts.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    joined = giants.join(parts, "row_no").select("doc_id", "row_key", F.flatten("parts.ids").alias("ids"))
    return usual.unionByName(joined)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for."""
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _pieces(model).spelled.__getitem__
        for batch in batches:
            texts = []
            for ids in batch.column(batch.schema.get_field_index("ids")):
                text = b"".join(map(spell, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                # Encoding puts a space before every text.
                texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
            texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)
