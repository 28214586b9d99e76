"""Each operator of this subpackage applied to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.language import identify_languages
from starmart.llm.licences import scan_licences
from starmart.llm.lines import without_repeated_lines
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import added_tokens, pack_documents
from starmart.llm.pages import extract_pages
from starmart.llm.pieces import encode_documents
from starmart.llm.quality import score_quality
from starmart.llm.secrets import secret_report
from starmart.llm.tables import read_table
from starmart.llm.top_matches import top_matches
from starmart.llm.vector_copies import near_vectors


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), added_tokens(tokenizer_file("byte_bpe_50k.json")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, root, "documents"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    return secret_report(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=4)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines taken out that an earlier document, or its own text, already has."""
    return without_repeated_lines(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without its site's template."""
    return extract_pages(read_table(spark, root, "pages"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))


def best_vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    embeddings = read_table(spark, root, "embeddings")
    return top_matches(embeddings, embeddings.where("vec_id % 50 = 0"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return encode_documents(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from pairs of labelled ones."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
