"""The corpus operators applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment, decontamination, extraction, language, packing, paragraphs, quality, scoring, search,
    secrets, simhash, toxicity,
)

SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.7  # from which a document counts as toxic
RULE_SAMPLE_ROWS = 2000  # on which the order of the quality rules is estimated


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    leaks = decontamination.leaked_items(F.col("text"), _table(spark, tables_dir, "benchmark"))
    return _table(spark, tables_dir, "documents").select("doc_id", F.inline(leaks))


def _remainder(divisor: int) -> Column:
    """A fixed pseudo-random remainder of each document's id, for holding documents out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = documents.sample(min(1.0, RULE_SAMPLE_ROWS / max(1, documents.count())), 7)
    rules = quality.ordered(quality.with_measures(sample), quality.standard_rules())
    measured = quality.with_measures(documents)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # The measured order decides quickly; the name follows the fixed one, so that it never depends on the sample.
    named = F.when(quality.first_rejection(rules).isNotNull(), quality.first_rejection(quality.standard_rules()))
    rejected = F.when(~F.col("base_failed"), named)
    return measured.withColumn("base_failed", failed).withColumn("rejected_by", rejected).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = language.predicted_language(F.col("text"), language_model(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def language_model(labelled: DataFrame) -> language.PieceModel:
    """Language models over the public multilingual vocabulary."""
    ranks = packing.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return language.fit_languages(labelled, ranks)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document, with counts of the strong kinds."""
    found = secrets.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(order: int) -> Column:
        return F.size(F.filter("strong", lambda span: span["kind"] == order)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(secrets.STRONG)], F.sha2(secrets.listed(F.col("strong")), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(_remainder(5) == 1, F.lit(False)).alias("held_out"), "text"
    )
    model, counts = scoring.fit_language_model(documents.where(~F.col("held_out")).select("text"))
    return scoring.with_scores(documents, model, counts).withColumn(
        "train_tokens", F.lit(model.total).cast("long")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that recur in the documents, exactly or nearly, and which of them to remove."""
    return paragraphs.repeated_paragraphs(_table(spark, tables_dir, "documents"), anywhere=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.with_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """One row per piece with its place and the checksum of its token ids."""
    ranks = packing.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    pieces = documents.select(
        "doc_id", F.inline(packing.token_pieces(F.col("text"), ranks, SEQUENCE_TOKENS))
    ).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies overlap in every document."""
    return alignment.with_pair_support(
        _table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    )
