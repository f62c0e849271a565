"""The training-data operators over a folder of tables, each with its usual settings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdiff.llm import archive, bpe, language, main_text, neighbours, passages, personal_data, ranked_search, toxicity, whitening
from bookdiff.llm.common import held_out, read
from bookdiff.llm.near_duplicates import near_duplicates
from bookdiff.llm.shared_shingles import overlapping_documents
from bookdiff.session import checkpoint_root


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth vector."""
    vectors = read(spark, tables, "embeddings")
    return neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5, slack=1.25)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ids = read(spark, tables, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and its offending sentences, by labels of other documents."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    model = toxicity.train(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score("text", model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending"
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint of 3-word shingles and its group of near-duplicates."""
    return near_duplicates(read(spark, tables, "documents"), shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Where benchmark items occur in documents, up to a tenth of edits."""
    return passages.find_passages(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts by kind, and the spans, with and without disguised ones."""
    spans = read(spark, tables, "documents").select("doc_id", personal_data.find("text").alias("spans"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id",
        *map(number, personal_data.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: ~s["disguised"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = read(spark, tables, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the other four fifths."""
    docs = read(spark, tables, "documents")
    model = language.train(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in a new shared folder, look all URLs up again and read their records."""
    pages = read(spark, tables, "pages")
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    archive.write_archive(pages, folder)
    records = archive.read_records(archive.look_up(spark, folder, pages), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return ranked_search.search(read(spark, tables, "documents"), read(spark, tables, "benchmark"), k=50)


def shingle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of documents that share 80 percent of them."""
    return overlapping_documents(read(spark, tables, "documents"), shingle_words=5, min_percent=80)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's 32 leading components, uncorrelated and of variance one."""
    found = whitening.whiten(read(spark, tables, "embeddings"), components=32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
