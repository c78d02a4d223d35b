"""Training-data jobs: each takes a session and the folder of tables and returns its result.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``embeddings``, ``pages`` and ``labels`` as Parquet tables.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from dinewise.llm import (
    best_fit_packing,
    boosted_quality,
    exact_dedup,
    infilling,
    language_profiles,
    lsh_forest,
    packing,
    page_wrappers,
    projection_passes,
    pseudonyms,
    records,
    sentencepiece_model,
    whitening,
)
from dinewise.session import output_root

#: Session setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.dinewise.pseudonym.key"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's pseudonym key; the fallback is public and only fit for trials, so it comes with a warning."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can undo pseudonyms made with the public trial key", stacklevel=2)
    return key or "trial"


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's token ids in training sequences of 2048."""
    return packing.packed(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return lsh_forest.near_duplicates(_table(spark, root, "documents"), size=2)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms of the same format."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, pseudonym_key(spark))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written as binary records; returns their index."""
    folder = f"{output_root(spark)}/token_records/{uuid.uuid4().hex}"
    return records.indexed_records(_table(spark, root, "documents"), folder)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, with each one's number of links."""
    return projection_passes.near_duplicate_vectors(_table(spark, root, "embeddings"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded with a SentencePiece model, and whether decoding gives each text back."""
    return sentencepiece_model.encoded(_table(spark, root, "documents")).drop("ids")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that state one."""
    return language_profiles.predicted_languages(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_wrappers.main_texts(_table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labelled ones."""
    return boosted_quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings in their sixteen leading components, decorrelated and of equal variance."""
    found = whitening.whitened(_table(spark, root, "embeddings"))
    return found.withColumn("deviation", found["deviation"].cast("long"))


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in as few sequences of 1024 tokens as possible."""
    return best_fit_packing.packed(_table(spark, root, "documents"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Checksums and lengths of the documents rearranged for filling in the middle."""
    return infilling.infilled(_table(spark, root, "documents"), with_output=False)
