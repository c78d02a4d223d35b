"""Exact duplicates of whole texts, found by comparing short recipes instead of the texts.

Method
    1. Each text, with every run of ASCII white space read as one space, is cut
       into chunks at places that its content decides: after the first sentence
       end beyond ``CHUNK_LEAST`` characters, or after ``CHUNK_MOST`` where none
       comes.  Equal texts are therefore cut alike.
    2. Chunks are deduplicated over the whole table.  Each distinct chunk gets
       one identifier; a chunk is told apart by its length and SHA-256, so an
       identifier stands for one content only.
    3. A text's recipe is the ordered list of its chunks' identifiers.  Texts
       are equal when their recipes are.

Scale
    The texts are read once and never shuffled.  What moves is 40 bytes per
    chunk of a thousand characters and more.  Chunks and recipes that millions
    of documents share collapse in partial aggregates before each shuffle, and
    their joins are ones that adaptive execution can split.  All steps are
    DataFrame operations that run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.columns import unused_name
from dinewise.session import ensure_checkpoint_dir

CHUNK_LEAST = 1024
CHUNK_MOST = 8192
_CHUNK = rf"(?s).{{{CHUNK_LEAST},{CHUNK_MOST - 2}}}?[.!?] |.{{1,{CHUNK_MOST}}}"


def normalised(text: str) -> F.Column:
    """A text column with null as empty and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunked(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, chunks``: length and SHA-256 of each chunk of a text, in order."""
    body = docs.select("doc_id", normalised("text").alias("body"))
    parts = F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("body", F.lit(_CHUNK), F.lit(0))
    )
    return body.select(
        "doc_id",
        F.sha2("body", 256).alias("text_sha256"),
        F.transform(parts, lambda c: F.struct(F.length(c).alias("n"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias(
            "chunks"
        ),
    )


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, recipe, copies``: one row per distinct document id and text.

    ``copies`` counts the rows that repeat both.
    """
    uses = chunked(docs).checkpoint(eager=True).select("doc_id", "text_sha256", F.posexplode("chunks").alias("at", "chunk"))
    identifiers = uses.select("chunk").distinct().withColumn("chunk_id", F.monotonically_increasing_id())
    # Written once, so that a lost executor can't renumber the chunks.
    identifiers = identifiers.checkpoint(eager=True)
    return uses.join(identifiers, "chunk").groupBy("doc_id", "text_sha256").agg(
        F.sort_array(F.collect_set(F.struct("at", "chunk_id")))["chunk_id"].alias("recipe"),
        F.count_if(F.col("at") == 0).alias("copies"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Of rows with equal texts the one with the smallest doc_id is kept;
    ``keep_id`` names it and ``group_size`` counts the rows.  Null texts equal
    empty ones.  Of rows that repeat both id and text, one is kept.  Null ids
    come after all others: a group of them alone keeps one row and has a null
    ``keep_id``.  Other columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    made = recipes(docs).checkpoint(eager=True)
    groups = made.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return made.join(groups.checkpoint(eager=True), "recipe").select(
        "doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.expr("sequence(1, copies)")).alias("copy")
    ).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    sha = unused_name(docs, "text_sha256")
    kept = exact_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias(sha))
    keyed = docs.withColumn(sha, F.sha2(normalised("text"), 256))
    with_id = keyed.join(kept, ["doc_id", sha], "left_semi").dropDuplicates(["doc_id", sha])
    without_id = keyed.where("doc_id IS NULL").join(kept.where("doc_id IS NULL"), sha, "left_semi").dropDuplicates([sha])
    return with_id.unionByName(without_id).select(docs.columns)
