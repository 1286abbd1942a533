"""A hierarchical Pitman-Yor language model fitted and applied with Spark.

Words are drawn from the restaurant of their context, and its new tables from
a parent restaurant that all contexts share.  A context is the ending of the
preceding word, so short words have a restaurant of their own and rare ones
share it with words that end alike.  Seats are sampled sweep by sweep: every
dish is cleared and its customers are seated again given all other tables.
The tables are kept with the counts, so every sweep goes on from the last one.
Every sweep leaves one sample.  A word's probability is its mean over the samples,
each taken with its own totals, so the probabilities of a context add up to one.

Words are dealt to buckets by hash.  One bucket holds all counts of its words,
and only totals per context, a table of fixed size, are shared.  The few words
that make up a large part of all text are scored where a document is read;
the other words travel to the bucket of their counts in packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import Workspace, text_key, word_blocks

CONTEXTS = 1024
ENDING_BYTES = 3
# A word with at least this share of all tokens is scored where it is read: at most as many words.
FREQUENT = 2048
FLUSH_TOKENS = 1 << 22
# How often everyone is seated anew between two samples.
RESEATINGS = 3
# Text whose tokens one bucket looks up; more text gets more buckets.
BUCKET_BYTES = 128 << 20
_END = b"\n"  # white space, so no word equals it


@dataclass(frozen=True)
class Totals:
    """What all buckets share: tokens, distinct words, customers and tables per context and in the parent."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float
    discount: float
    strength: float

    def backoff(self) -> np.ndarray:
        return (self.strength + self.discount * self.tables) / (self.strength + self.customers)

    def parent_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        new = (self.strength + self.discount * self.parent_tables) / (self.words + 1)
        return (customers - self.discount * tables + new) / (self.strength + self.parent_customers)

    def unknown(self) -> float:
        return float(self.parent_probability(np.zeros(1), np.zeros(1))[0])


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def tokenise(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and context of every token, an end token after each text, and the texts' token counts."""
    numbers, parts, lengths = _Numbers({_END: 0}), [], []
    for text in texts:
        size = 1
        for words in word_blocks(text.lower()):
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size += len(words)
        parts.append(np.zeros(1, np.int32))
        lengths.append(size)
    number = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers)).view(np.int64)
    endings = np.fromiter((xxhash.xxh32_intdigest(w[-ENDING_BYTES:]) % CONTEXTS for w in numbers), np.int16, len(numbers))
    # The end of one text precedes the first word of the next.
    return hashes[number], endings[np.concatenate([[0], number[:-1]])][: len(number)], np.array(lengths, np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[tuple[pa.Table, tuple]]:
    """Rows together with their tokens, a limited amount of text at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(text_at).nbytes
        if size >= FLUSH_TOKENS * 6:
            yield _tokenised(held, text_at)
            held, size = [], 0
    if held:
        yield _tokenised(held, text_at)


def _tokenised(batches: list[pa.RecordBatch], text_at: int) -> tuple[pa.Table, tuple]:
    texts = (text.as_py() for batch in batches for text in batch.column(text_at).cast(pa.binary()))
    return pa.Table.from_batches(batches), tokenise(texts)


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (hashes.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for b in range(buckets):
        at = order[ends[b - 1] if b else 0 : ends[b]]
        if len(at):
            yield b, at


def _sum_pairs(hashes: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(hashes):
        return hashes, contexts, counts
    order = np.lexsort((contexts, hashes))
    hashes, contexts = hashes[order], contexts[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1])])
    return hashes[new], contexts[new], np.add.reduceat(counts[order], new)


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket``, ``hashes``, ``contexts``, ``counts``: how often each word follows each context."""
    names = ["bucket", "hashes", "contexts", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (hashes, contexts, _) in _stretches(batches, 0):
            found = _sum_pairs(hashes, contexts, np.ones(len(hashes), np.int64))
            for bucket, at in _by_bucket(found[0], buckets):
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *[pa.array([a[at].tobytes()]) for a in found]], names)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        columns = [np.frombuffer(b"".join(group[n]), t) for n, t in (("hashes", np.int64), ("contexts", np.int16), ("counts", np.int64))]
        packed = [[a.tobytes()] for a in _sum_pairs(*columns)]
        return pd.DataFrame(dict(zip(names, [[group["bucket"].iloc[0]], *packed])))

    schema = "bucket int, hashes binary, contexts binary, counts binary"
    return texts.mapInArrow(count, schema).groupBy("bucket").applyInPandas(merge, schema)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers one by one; later ones in blocks of a sixteenth of those seated."""
    order = np.argsort(-customers, kind="stable")
    sizes, new, tables, seated = customers[order], new_table[order], np.ones(len(order)), 1
    while (open_ := int(np.searchsorted(-sizes, -seated))) > 0:
        step = max(1, seated // 16)
        chance = new[:open_] / (new[:open_] + seated - discount * tables[:open_])
        tables[:open_] += rng.binomial(np.minimum(step, sizes[:open_] - seated), chance)
        seated += step
    result = np.empty(len(order))
    result[order] = tables
    return result


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row at a time, as a row holds a whole bucket."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


class _Bucket:
    """The restaurants' dishes that one bucket holds, with the tables of one sample; at first each dish has one."""

    def __init__(self, row: dict, totals: Totals | None, sample: int = -1):
        self.hashes, self.contexts, self.counts = (
            np.frombuffer(row[n], t) for n, t in (("hashes", np.int64), ("contexts", np.int16), ("counts", np.int64))
        )
        self.starts = np.flatnonzero(np.r_[True, self.hashes[1:] != self.hashes[:-1]])
        self.word = np.repeat(np.arange(len(self.starts)), np.diff(np.r_[self.starts, len(self.hashes)]))
        self.totals, self.tables, self.parent_tables = totals, np.ones(len(self.hashes)), np.ones(len(self.starts))
        if row.get("tables"):
            self.tables[self.counts > 1] = np.frombuffer(row["tables"][sample], np.int64)
            self.parent_tables[self.parent_customers() > 1] = np.frombuffer(row["parent_tables"][sample], np.int64)

    def seating(self) -> dict[str, bytes]:
        """The tables to go on from, without those of single customers, who always have one."""
        several = {"tables": self.tables[self.counts > 1], "parent_tables": self.parent_tables[self.parent_customers() > 1]}
        return {name: tables.astype(np.int64).tobytes() for name, tables in several.items()}

    def parent_customers(self) -> np.ndarray:
        return np.add.reduceat(self.tables, self.starts)

    def parent(self) -> np.ndarray:
        return self.totals.parent_probability(self.parent_customers(), self.parent_tables)

    def sweep(self, rng: np.random.Generator) -> None:
        t = self.totals
        new = (t.strength + t.discount * t.tables)[self.contexts] * self.parent()[self.word]
        self.tables = seat(self.counts, new, t.discount, rng)
        base = np.full(len(self.starts), (t.strength + t.discount * t.parent_tables) / (t.words + 1))
        self.parent_tables = seat(self.parent_customers().astype(np.int64), base, t.discount, rng)


def _swept(pairs: DataFrame, totals: Totals, sweep: int, seed: int) -> DataFrame:
    """``pairs`` with one more sample: the tables after seating everyone ``RESEATINGS`` times, starting from the last sample."""
    names = ["bucket", "hashes", "contexts", "counts", "tables", "parent_tables"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows(batches):
            row = batch.to_pylist()[0]
            bucket, rng = _Bucket(row, totals), np.random.default_rng([seed, row["bucket"], sweep])
            for _ in range(RESEATINGS):
                bucket.sweep(rng)
            seating = bucket.seating()
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *[pa.array([[*(row.get(n) or []), seating[n]]]) for n in names[4:]]], names)

    kinds = ["int", *["binary"] * 3, *["array<binary>"] * 2]
    return pairs.mapInArrow(run, ", ".join(f"{n} {kind}" for n, kind in zip(names, kinds)))


def _totals(pairs: DataFrame, discount: float, strength: float) -> Totals:
    """The totals over all buckets in their last sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(4 + 2 * CONTEXTS)
        for batch in _rows(batches):
            for row in batch.to_pylist():
                bucket = _Bucket(row, None)
                customers, tables = (np.bincount(bucket.contexts, w, CONTEXTS) for w in (bucket.counts, bucket.tables))
                shared = [bucket.counts.sum(), len(bucket.starts), bucket.tables.sum(), bucket.parent_tables.sum()]
                sums += np.concatenate([shared, customers, tables])
        yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    sums = pairs.mapInArrow(run, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
    found = np.zeros(4 + 2 * CONTEXTS)
    for row in sums.collect():
        found[row["pos"]] = row["sum"]
    return Totals(
        int(found[0]), int(found[1]), found[4 : 4 + CONTEXTS], found[4 + CONTEXTS :], found[2], found[3], discount, strength
    )


def _predictions(pairs: DataFrame, samples: list[Totals]) -> DataFrame:
    """Per bucket: ``words``, their count and parent probability in each sample, and what seen pairs have beyond it on average."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows(batches):
            for row in batch.to_pylist():
                parents, own = [], 0
                for sample, totals in enumerate(samples):
                    bucket = _Bucket(row, totals, sample)
                    parents.append(bucket.parent().astype(np.float32))
                    seated = totals.strength + totals.customers[bucket.contexts]
                    own += (bucket.counts - totals.discount * bucket.tables) / seated / len(samples)
                columns = [bucket.hashes[bucket.starts], np.add.reduceat(bucket.counts, bucket.starts), np.stack(parents, axis=1),
                           bucket.starts.astype(np.int64), bucket.contexts, own.astype(np.float32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["bucket"]], pa.int32()), *[pa.array([c.tobytes()]) for c in columns]], ["bucket", *_MODEL]
                )

    return pairs.mapInArrow(run, "bucket int, " + ", ".join(f"{n} binary" for n in _MODEL))


_MODEL = {"words": np.int64, "counts": np.int64, "parent": np.float32, "starts": np.int64, "contexts": np.int16, "own": np.float32}


class Scorer:
    """Log probabilities of tokens whose words are all in one part of the model, or in none."""

    def __init__(self, part: dict, samples: list[Totals]):
        # One row per context and one column per sample.
        self._backoff = np.stack([t.backoff() for t in samples], axis=1) / len(samples)
        self._unknown = np.array([t.unknown() for t in samples])
        for name, kind in _MODEL.items():
            setattr(self, name, np.frombuffer(part[name], kind))
        self.parent = self.parent.reshape(-1, len(samples))
        lengths = np.diff(np.r_[self.starts, len(self.contexts)])
        self._pairs = np.repeat(np.arange(len(self.words)), lengths) * CONTEXTS + self.contexts

    def score(self, hashes: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token and the count of its word in the training text."""
        if not len(self.words):
            return np.log10(self._backoff[contexts] @ self._unknown), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        chance = np.zeros(len(hashes))
        for backoff, parent, unknown in zip(self._backoff.T, self.parent.T, self._unknown):
            chance += backoff[contexts] * np.where(known, parent[at], unknown)
        pair = at * CONTEXTS + contexts
        near = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        seen = known & (self._pairs[near] == pair)
        return np.log10(chance + np.where(seen, self.own[near], 0)), np.where(known, self.counts[at], 0)


def _frequent(model: DataFrame, least: float) -> dict:
    """The part of the model for words with at least ``least`` occurrences, sorted by hash."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = {n: np.frombuffer(row[n], k) for n, k in _MODEL.items()}
                parent = part["parent"].reshape(len(part["words"]), -1)
                ends = np.r_[part["starts"][1:], len(part["contexts"])]
                for i in np.flatnonzero(part["counts"] >= least):
                    span = slice(part["starts"][i], ends[i])
                    yield pa.RecordBatch.from_pydict({
                        "word": [part["words"][i]], "count": [part["counts"][i]], "parent": [parent[i].tobytes()],
                        "contexts": [part["contexts"][span].tobytes()], "own": [part["own"][span].tobytes()],
                    })

    rows = sorted(model.mapInArrow(pick, "word long, count long, parent binary, contexts binary, own binary").collect())
    lengths = [len(r.contexts) // 2 for r in rows]
    return {
        "words": np.array([r.word for r in rows], np.int64).tobytes(), "counts": np.array([r["count"] for r in rows], np.int64).tobytes(),
        "parent": b"".join(bytes(r.parent) for r in rows),
        "starts": (np.cumsum([0, *lengths])[:-1]).astype(np.int64).tobytes(),
        "contexts": b"".join(bytes(r.contexts) for r in rows), "own": b"".join(bytes(r.own) for r in rows),
    }


def _sums(documents: np.ndarray, score: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Per document: log probability, sum of log10(count + 1), and known tokens."""
    return np.stack([np.bincount(documents, w, size) for w in (score, np.log10(count + 1.0), count > 0)], axis=1)


def score_documents(
    docs: DataFrame, training: DataFrame, discount: float = 0.75, strength: float = 1.0, samples: int = 2,
    seed: int = 7, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Fit the model on the texts of ``training`` and score every whole text of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (a unigram model with one added to each count) and ``score``,
    both as log10 probabilities of the text with its end.  Letters A-Z are
    lowered.  A null text is an empty one, whose only token is its end.
    Rows that repeat an id and a text get the same scores.
    """
    work = Workspace(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // BUCKET_BYTES))
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    pairs = work.store(count_pairs(training.select(text), buckets), "pairs")
    totals, sampled = _totals(pairs, discount, strength), []
    for sweep in range(1, samples + 1):
        pairs = work.store(_swept(pairs, totals, sweep, seed), f"pairs-{sweep}")
        totals = _totals(pairs, discount, strength)
        sampled.append(totals)
    model = work.store(_predictions(pairs, sampled), "model")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(model, max(1, totals.tokens / FREQUENT)))

    key = F.xxhash64(F.col(id_column), text_key(F.col(text_column)))
    packet = ["bucket", "hashes", "contexts", "owners", "documents", "sums"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, turn = Scorer(frequent.value, sampled), 0
        for rows, (hashes, contexts, lengths) in _stretches(batches, 1):
            keys, owner = rows.column(0).to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
            at = np.minimum(np.searchsorted(scorer.words, hashes), max(0, len(scorer.words) - 1))
            here = scorer.words[at] == hashes if len(scorer.words) else np.zeros(len(hashes), bool)
            sums = _sums(owner[here], *scorer.score(hashes[here], contexts[here]), len(keys))
            sums = np.column_stack([sums, lengths, np.ones(len(keys))])
            turn += 1
            columns = [pa.array([b""])] * 3 + [pa.array([keys.tobytes()]), pa.array([sums.tobytes()])]
            yield pa.RecordBatch.from_arrays([pa.array([(int(keys[0]) + turn) % buckets], pa.int32()), *columns], packet)
            hashes, contexts, owner = hashes[~here], contexts[~here], owner[~here]
            for bucket, at in _by_bucket(hashes, buckets):
                mine, owners = np.unique(owner[at], return_inverse=True)
                columns = [hashes[at], contexts[at], owners.astype(np.int32), keys[mine]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), *[pa.array([c.tobytes()]) for c in columns], pa.array([b""])], packet
                )

    def look_up(packets: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        empty = {name: b"" for name in _MODEL}
        scorer, keys, sums = Scorer(part.iloc[0].to_dict() if len(part) else empty, sampled), [], []
        for row in packets.itertuples():
            documents = np.frombuffer(row.documents, np.int64)
            keys.append(documents)
            if row.sums:
                sums.append(np.frombuffer(row.sums).reshape(-1, 5))
                continue
            found = scorer.score(np.frombuffer(row.hashes, np.int64), np.frombuffer(row.contexts, np.int16))
            found = _sums(np.frombuffer(row.owners, np.int32), *found, len(documents))
            sums.append(np.column_stack([found, np.zeros((len(documents), 2))]))
        if not keys:
            return pd.DataFrame({"part": [], "documents": [], "sums": []})
        keys, sums = np.concatenate(keys), np.concatenate(sums)
        parts = list(_by_bucket(keys, buckets))
        return pd.DataFrame({
            "part": [b for b, _ in parts], "documents": [keys[at].tobytes() for _, at in parts], "sums": [sums[at].tobytes() for _, at in parts]
        })

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        keys, sums = np.frombuffer(b"".join(group["documents"]), np.int64), np.frombuffer(b"".join(group["sums"])).reshape(-1, 5)
        keys, at = np.unique(keys, return_inverse=True)
        columns = [np.bincount(at, sums[:, i]) for i in range(5)]
        # Repeated rows share a key and have been added up.
        names = ("score", "log_counts", "n_known", "n_tokens")
        return pd.DataFrame({"key": keys} | {name: column / columns[4] for name, column in zip(names, columns)})

    packets = docs.select(key.alias("key"), text).mapInArrow(
        spread, "bucket int, hashes binary, contexts binary, owners binary, documents binary, sums binary"
    )
    parts = packets.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInPandas(look_up, "part int, documents binary, sums binary")
    scores = parts.groupBy("part").applyInPandas(add_up, "key long, score double, log_counts double, n_known double, n_tokens double")
    smoothing = float(np.log10(totals.tokens + totals.words + 1))
    ids = docs.select(F.col(id_column).alias("doc_id"), key.alias("key"))
    return ids.join(scores, "key").select(
        "doc_id", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * smoothing).alias("base_score"), "score",
    )
