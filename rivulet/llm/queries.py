"""The operators applied to whole tables of a folder, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_quality,
    merkle,
    minhash,
    mixing,
    packing,
    personal_data,
    secret_scan,
    url_rules,
    vector_codes,
)
from rivulet.llm.chat_format import formatted_text, learned_text, parse_turns
from rivulet.llm.spans import count_kind, listed, of_kinds
from rivulet.llm.text import fold_ascii, word_count
from rivulet.sources.tables import table_path

SECRET_BASE = ("assign", "access", "hex")
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder of tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the newest (largest id) stays."""
    groups = exact_dedup.exact_groups(documents(spark, folder), keep_largest=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document, in words."""
    sized = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, F.col("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return _span_report(found, personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and places."""
    return _span_report(secret_scan.scan_secrets(documents(spark, folder)), SECRET_BASE)


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    spans = F.col("spans")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in base],
        _digest(listed(of_kinds(spans, base))).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it is worth keeping."""
    judged = line_quality.judge_documents(documents(spark, folder))
    return judged.select(F.col("id").alias("doc_id"), *line_quality.MEASURES, "base_failed", "kept", "boilerplate_words")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the host and path rules allow."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the ids is held out of training to measure accuracy."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train_on(docs.where(~held_out))
    found = language_id.predict_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 2048."""
    pieces = packing.pack_documents(documents(spark, folder), vocabulary_path())
    return pieces.withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = minhash.near_duplicates(documents(spark, folder), width=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, and how far they are from the vectors they stand for."""
    codes, codebooks = vector_codes.compress_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    entries = F.lit(sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest())
    code = F.lower(F.hex("code"))
    return codes.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", entries.alias("codebooks_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of benchmark items."""
    found = decontamination.find_contamination(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which every fifth text lost its capitals."""
    docs = documents(spark, folder)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & text.isNotNull()
    copy = merkle.leaf_hash(*fields, F.when(changed, fold_ascii(text)).otherwise(text))
    proofs = merkle.prove_documents(docs, merkle.leaf_hash(*fields, text), copy=copy, whole_paths=False)
    return proofs.withColumnsRenamed({"id": "doc_id", "path": "proof_sha256"}).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def conversation_report(rendered: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from the formatted text and its loss mask."""
    read = rendered.select("conversation", formatted_text(F.col("chunks")).alias("formatted"), learned_text(F.col("chunks")).alias("learned"))
    turns = parse_turns(F.col("formatted"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("turns", turns).select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        _digest(spoken).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
