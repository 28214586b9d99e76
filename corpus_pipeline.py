"""Prepare a corpus for training: from the documents table to packed token sequences.

Each stage takes the documents that its predecessor kept, as written to shared storage, and its
decisions take effect: what it returns is what the next stage sees. All but the last
return the columns of documents. Null texts count as empty; columns that a stage doesn't need may hold anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language import UNDETERMINED, held_out, language_of, learn_profiles, least_scores
from starmart.llm.lines import without_repeated_lines
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import added_tokens, pack_documents
from starmart.llm.queries import tokenizer_file
from starmart.llm.secrets import find_secrets, redacted
from starmart.llm.tables import read_table, share_package, stored


HIDDEN = "_documents_own"


def counted(changed: DataFrame, columns: list[str], hidden: str) -> DataFrame:
    """The given columns of documents whose text was changed, n_chars among them if it is one.

    The column `hidden`, if the documents have it, was named HIDDEN meanwhile, as the stage makes one of that name.
    """
    chars = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in columns else {}
    return changed.withColumns(chars).select([F.col(HIDDEN).alias(c) if c == hidden else F.col(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every known language; fill in a missing lang.

    Texts are unlike a language if they score far below its own texts of their length. Of a few letters any text may stay.
    If no document names its language there is nothing to compare with, and only texts without letters go.
    """
    share_package(spark)
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    profiles = learn_profiles(docs.where(~out))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(F.col("text"), profiles, least_scores(docs.where(out), profiles)))
    known = found.where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") > 0))
    return known.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; documents of which no words are left go."""
    share_package(spark)
    left = without_repeated_lines(docs.withColumnRenamed("repeated_lines", HIDDEN)).where((F.col("repeated_lines") == 0) | F.col("text").rlike(r"\S"))
    return counted(left, docs.columns, "repeated_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near duplicates."""
    share_package(spark)
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    found = find_secrets(docs.withColumnRenamed("secrets", HIDDEN))
    return counted(found.withColumn("text", redacted(F.col("text"), F.col("secrets"))), docs.columns, "secrets")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of every document and their places in sequences of 1024 tokens."""
    share_package(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), added_tokens(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
