"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps; the
last returns their tokens. Every stage's result is written before the next begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdiff.llm import bpe, language, passages, personal_data
from bookdiff.llm.common import cut, held_out, read
from bookdiff.llm.fingerprints import fingerprint
from bookdiff.llm.near_duplicates import near_duplicates
from bookdiff.session import checkpoint_root


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a letter in their text; a missing ``lang`` becomes the language found.

    Raises ValueError if there are such documents but none to learn a language from.
    """
    model = language.train(docs.where(~held_out("doc_id")))
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no language could be learned: no document to learn from has a lang and a text")
    # As a generated column, so that the filter and the new lang share one pass over the texts.
    lang = F.explode(F.array(language.identify("text", model).getField("lang"))).alias("found")
    kept = docs.select(F.struct("*").alias("doc"), lang).where(F.col("found") != language.UNKNOWN)
    columns = {c: F.col("doc").getField(c) for c in docs.columns} | {"lang": F.coalesce("doc.lang", "found")}
    return kept.select(*[column.alias(c) for c, column in columns.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of near-duplicates the one with the smallest id; rows without an id stay.

    Rows that share an id with different texts are judged each by its own text. Of
    those that share the text's fingerprint too, the first by text and other columns stays.
    """
    groups = cut(near_duplicates(docs.where("doc_id is not null"), shingle_words=3, max_bits=2))
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = groups.where("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    unnamed = docs.where("doc_id is null")
    if repeated.isEmpty():
        return docs.join(kept, "doc_id", "left_semi").union(unnamed)

    single = docs.join(kept.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
    text_print = F.lower(F.lpad(F.hex(fingerprint("text", 3)), 16, "0"))
    several = cut(docs.join(repeated, "doc_id", "left_semi")).select("doc_id", text_print.alias("fingerprint"), F.struct("*").alias("doc"))
    chosen = several.join(kept, ["doc_id", "fingerprint"], "left_semi")
    order = Window.partitionBy("doc_id", "fingerprint").orderBy("doc.text", F.xxhash64("doc"))
    first = chosen.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*").select(docs.columns)
    return single.union(first).union(unnamed)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return passages.without_passages(docs, read(spark, tables, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return docs.withColumn("text", personal_data.redact("text")).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document, with its language and source."""
    tokens = docs.select("doc_id", "lang", "source", bpe.encode("text").alias("token_ids"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; results lie in a new shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
