"""Token ids in plain binary shards, with an index from document keys to their place.

Shards hold nothing but ids, in ascending order of the documents.  The index
is a minimal perfect hash from a document's key to its entry: shard, offset,
length and a fingerprint that tells unknown keys apart.
"""

from __future__ import annotations

import functools
import io
import json
import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.llm import storage
from driftwatch.llm.perfect_hash import PerfectHash, mix
from driftwatch.llm.workspace import Workspace, word_blocks

# Keys in one part of the index, which one task builds or reads at a time.
PART_KEYS = 1 << 20
_CACHED_WORDS = 1 << 20
_READ_BYTES = 8 << 20
_LETTERS = string.ascii_lowercase


@dataclass(frozen=True)
class TokenStore:
    """``shards``: shard, file, n_tokens, start.  ``index``: part, file.  ``id_type``: numpy type of the ids."""

    shards: DataFrame
    index: DataFrame
    parts: int
    id_type: str


class WordEncoder:
    """Encodes texts word by word for tokenizers that drop white space, remembering words it has seen."""

    def __init__(self, content: str, id_type: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._type, self._known = Tokenizer.from_str(content), id_type, {}
        self._lowers = '"Lowercase"' in json.dumps(json.loads(content)["normalizer"])
        # Marks that the tokenizer takes from the end of a word, with their ids; nothing if it changes plain letters.
        self._marks = {b"": []} if self._pieces(_LETTERS) == [_LETTERS] else {}
        for mark in string.punctuation if self._marks else "":
            if self._pieces(_LETTERS + mark) == [_LETTERS, mark]:
                self._marks[mark.encode()] = self._tokenizer.encode(mark, add_special_tokens=False).ids

    def _pieces(self, word: str) -> list[str]:
        """What the tokenizer's model gets to see of a word."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return [piece for piece, _ in splitter.pre_tokenize_str(word)] if splitter else [word]

    def _ids(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """The ids of each word.  Words of plain letters go to the model alone, at a fourth of the cost of all steps."""
        tokenize, letters, others = self._tokenizer.model.tokenize, _LETTERS.encode(), []
        for word in words:
            mark = word.translate(None, letters)
            if mark in self._marks and word.endswith(mark) and len(word) > len(mark):
                yield word, [token.id for token in tokenize(word[: len(word) - len(mark)].decode())] + self._marks[mark]
            else:
                others.append(word)
        encoded = self._tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        yield from ((word, e.ids) for word, e in zip(others, encoded))

    def encode(self, data: bytes) -> bytes:
        """The packed ids of a UTF-8 text."""
        # Special tokens are spelled in lower case, so a text that may hold one stays as it is.
        if self._lowers and b"<|" not in data:
            data = data.lower()
        return b"".join(self._block(words) for words in word_blocks(data))

    def _block(self, words: list[bytes]) -> bytes:
        known = self._known
        new = [word for word in set(words) if word not in known]
        if new:
            if len(known) + len(new) > _CACHED_WORDS:
                known.clear()
                new = list(set(words))
            known.update((word, np.array(ids, self._type).tobytes()) for word, ids in self._ids(new))
        return b"".join([known[word] for word in words])


@functools.lru_cache(maxsize=1)
def _encoder(content: str, id_type: str) -> WordEncoder:
    return WordEncoder(content, id_type)


def _key(column: str):
    return F.xxhash64(F.col(column))


def _write_index(folder: str, entries: pd.DataFrame) -> str:
    """One part of the index: the hash, then the entries in the order of their numbers."""
    # Rows that repeat a key lie next to each other and are one entry.
    entries = entries.groupby("key", sort=False).agg({"shard": "min", "offset": "min", "n_tokens": "sum"}).reset_index()
    keys = entries["key"].to_numpy(np.int64).view(np.uint64)
    table = PerfectHash.build(keys)
    order = np.argsort(table.numbers(keys))
    columns = {name: entries[name].to_numpy()[order] for name in ("shard", "offset", "n_tokens")}
    packed = io.BytesIO()
    np.savez(packed, sizes=table.sizes, bits=table.bits, ranks=table.ranks, fingerprint=_fingerprint(keys)[order], **columns)
    uri, out = storage.create(folder, ".index")
    with out:
        out.write(packed.getbuffer())
    return uri


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", part_keys: int = PART_KEYS
) -> TokenStore:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of the documents.

    The tokenizer must drop white space, so that words are encoded on their
    own.  Ids take two bytes if the vocabulary allows.  A null text is empty; a
    null id comes first.  Rows that repeat an id are one entry with all their ids.
    """
    work = Workspace(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    from tokenizers import Tokenizer

    id_type = "<u2" if max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end, width = np.array([end_id], id_type).tobytes(), np.dtype(id_type).itemsize
    folder = f"{work.path}/tokens"
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(_key("doc_id").alias("key"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, out, uri, offset = _encoder(content, id_type), TaskContext.get().partitionId(), None, "", 0
        for batch in batches:
            if out is None:
                uri, out = storage.create(folder, ".ids")
            offsets, lengths = [], []
            for text in batch.column(1).cast(pa.binary()):
                ids = encoder.encode(text.as_py()) + end
                out.write(ids)
                offsets.append(offset)
                lengths.append(len(ids) // width)
                offset += lengths[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shard] * n, pa.int32()), pa.array([uri] * n), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["key", "shard", "file", "offset", "n_tokens"],
            )
        if out is not None:
            out.close()

    entries = work.store(ordered.mapInArrow(write, "key long, shard int, file string, offset long, n_tokens long"), "entries")
    shards = entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n"))
    shards = work.store(shards.withColumn("start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")), "shards")
    parts = max(1, -(-(shards.agg(F.sum("n")).first()[0] or 0) // part_keys))

    def build(part: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [part[0]], "file": [_write_index(folder, group)]})

    placed = entries.select(F.pmod("key", F.lit(parts)).cast("int").alias("part"), "key", "shard", "offset", "n_tokens")
    index = work.store(placed.groupBy("part").applyInPandas(build, "part int, file string"), "index")
    return TokenStore(shards.drop("n"), index, parts, id_type)


@functools.lru_cache(maxsize=2)
def _read_index(uri: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    with storage.open_stream(uri) as stream:
        content = np.load(io.BytesIO(stream.read()))
    return PerfectHash(content["sizes"], content["bits"], content["ranks"]), {
        name: content[name] for name in ("fingerprint", "shard", "offset", "n_tokens")
    }


def find_tokens(store: TokenStore, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``shard``, ``offset``, ``n_tokens`` of the keys that the index holds, looked up in constant time each."""
    asked = keys.select(F.col(id_column).alias("doc_id"), _key(id_column).alias("key"))
    asked = asked.withColumn("part", F.pmod("key", F.lit(store.parts)).cast("int")).join(store.index, "part")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, files = batch.column(0), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_pandas()
            for uri, at in files.groupby(files).groups.items():
                table, entries = _read_index(uri)
                at = np.asarray(at)
                number = table.numbers(hashes[at])
                known = (number >= 0) & (entries["fingerprint"][number] == _fingerprint(hashes[at]))
                at, number = at[known], number[known]
                columns = [ids.take(pa.array(at)), *[pa.array(entries[c][number]) for c in ("shard", "offset", "n_tokens")]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "offset", "n_tokens"])

    kind = asked.schema["doc_id"].dataType.simpleString()
    return asked.select("doc_id", "key", "file").mapInArrow(look_up, f"doc_id {kind}, shard int, offset long, n_tokens long")


def read_tokens(store: TokenStore, keys: DataFrame, id_column: str = "doc_id", ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids_crc32`` and, unless left out, the ``ids`` of each key.

    The checksum is taken over the ids as unsigned 32-bit little-endian numbers.
    """
    found = find_tokens(store, keys, id_column)
    placed = found.join(store.shards.select("shard", "file", "start"), "shard")
    placed = placed.select("doc_id", "file", "offset", "n_tokens", (F.col("start") + F.col("offset")).alias("start"))
    ordered = placed.repartitionByRange("start").sortWithinPartitions("start")
    id_type, width = store.id_type, np.dtype(store.id_type).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file, begin, held = None, None, 0, b""
        for batch in batches:
            sums, values = [], []
            for uri, offset, count in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if uri != current:
                    current, file, begin, held = uri, storage.open_file(uri), 0, b""
                at, size = offset * width, count * width
                if not begin <= at <= at + size <= begin + len(held):
                    file.seek(at)
                    begin, held = at, file.read(max(size, _READ_BYTES))
                found = np.frombuffer(held, id_type, count, at - begin).astype("<u4")
                sums.append(zlib.crc32(found))
                values.append(found if ids else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(4), batch.column(3), pa.array(sums, pa.int64()), pa.array(values, pa.list_(pa.int32()))],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
            )

    kind = placed.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, ids array<int>")
