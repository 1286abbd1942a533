"""The corpus operators applied to a folder of Parquet tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.chat_format import format_conversations, read_conversations
from driftwatch.llm.exact_dedup import exact_duplicates
from driftwatch.llm.fill_middle import fill_in_middle, original_text
from driftwatch.llm.line_dedup import drop_shared_lines
from driftwatch.llm.mixing import cyclic_weights, mix_sources
from driftwatch.llm.pitman_yor import score_documents
from driftwatch.llm.quality_classifier import held_out, score_quality, train_quality_model
from driftwatch.llm.quality_rules import judge_quality
from driftwatch.llm.sentencepiece_scan import decode_ids, encode_texts
from driftwatch.llm.simhash import simhash_groups
from driftwatch.llm.token_store import read_tokens, write_tokens
from driftwatch.llm.vector_clusters import centroid_table, cluster_vectors
from driftwatch.llm.warc import read_archives, write_archives
from driftwatch.llm.workspace import text_key
from driftwatch.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    members = exact_duplicates(read_table(spark, folder, "documents"))
    return members.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over four-word shingles, grouped at up to four differing bits."""
    groups = simhash_groups(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    # A text with fingerprint f is written as 16 hexadecimal digits, leading zeros included.
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document when its sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1))).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every text, learned from two thirds of the labelled documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    left_out = held_out(F.col("doc_id"), folds=3, fold=1)
    scores = score_quality(docs, train_quality_model(docs, labels.where(~left_out)))
    good = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", left_out.alias("held_out"), "score", good.alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay under quality limits that follow their language and source."""
    verdicts = judge_quality(read_table(spark, folder, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "lang", "source", "too_high")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    pages = read_table(spark, folder, "pages")
    records = read_archives(write_archives(pages), payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"), "valid", "url",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and summarise what is read back from them."""
    return read_conversations(format_conversations(conversations, _tokenizer("byte_bpe_50k.json")))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and look each one up again through the index."""
    docs = read_table(spark, folder, "documents")
    store = write_tokens(docs, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_tokens(store, docs.select("doc_id").distinct(), ids=False).drop("ids")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and whether decoding them gives the text back."""
    return encoded_documents(read_table(spark, folder, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_ids``, ``ids`` and ``round_trip``, whether decoding the ids gives the text."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(docs, model), model)
    # An empty and a missing text both decode to an empty one.
    same = text_key(F.col("decoded")) == F.coalesce(F.nullif("row_key", text_key(F.lit(None).cast("string"))), text_key(F.lit("")))
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("round_trip"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every text under a language model learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    left_out = held_out(F.col("doc_id"), folds=7, fold=2)
    scores = score_documents(docs, docs.where(~left_out))
    return scores.select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds, with the distances within them."""
    vectors = read_table(spark, folder, "embeddings")
    assigned, centroids = cluster_vectors(vectors, k=40, rounds=5, dims=64, scale=256, seed=2)
    digest = F.sha2(F.array_join(F.col("components").cast("array<string>"), ","), 256)
    names = centroid_table(vectors, centroids).select("cluster", digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"), min_documents=10, min_chars=1)
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256)
    return kept.select("row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents cut in three for filling in the middle, and whether the texts can be restored."""
    made = fill_in_middle(read_table(spark, folder, "documents"), rate=50, suffix_first_rate=80, seed=42)
    restored = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
