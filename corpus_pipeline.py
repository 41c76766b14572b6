"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.mixing import mixed_documents, word_count
from cabwork.llm.ngram_join import similar_documents
from cabwork.llm.packing import pack_documents
from cabwork.llm.repeats import without_repeats
from cabwork.llm.storage import stored
from cabwork.llm.toxicity import labelled_documents, toxicity_scores
from cabwork.tables import read_table

#: Bytes of a repeated passage: fifty words of three letters or more.
PASSAGE_BYTES = 150


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    labelled = labelled_documents(docs, read_table(spark, sf_dir, "labels"))
    return toxicity_scores(docs, labelled, docs.columns).where("score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first, of each class that shares four fifths of its five-word shingles."""
    classes = similar_documents(docs, 5, Fraction(4, 5))
    return docs.join(classes.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; one that has nothing else goes."""
    others = tuple(c for c in docs.columns if c != "text")
    rows = without_repeats(docs, PASSAGE_BYTES, others).where("n_removed = 0 or n_removed < n_bytes")
    # A cut can split a letter; what is left of it becomes the replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return rows.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions that the sources' weights set; some come up to three times."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Copies are gone by now, but a document can come up several times, whole or in part.
    """
    return pack_documents(docs.select("doc_id", "source", word_count("text").alias("size"),
                                      F.col("doc_id").alias("cluster")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
