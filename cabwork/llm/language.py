"""Language of texts by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.grams import class_counts, count_matrix, gram_slots, sums_per_text
from cabwork.llm.text_arrays import PIECE_BYTES, pieces
from cabwork.llm.toxicity import fold
from cabwork.tables import read_table

GRAM = 3
BITS = 16
UNKNOWN = "und"


def predict_language(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of belief in it, to columns ``keep``.

    ``labelled`` has ``text`` and ``label``. Each language is a multinomial over
    2**16 slots of three characters; all labelled texts are counted. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    when nothing is labelled. Of equally likely languages the first by name wins.
    """
    labels, counts = count_matrix(class_counts(labelled.where("label is not null"), GRAM, BITS), BITS)
    # The matrix has 2**16 rows for each known language.
    chances = docs.sparkSession.sparkContext.broadcast(
        np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)).T.astype(np.float32).copy())
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(labels))
    rows = docs.select(*dict.fromkeys([*keep, "text"]), spoken.alias("_spoken"))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema.fields[-2:]:
        field.nullable = True

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = chances.value, np.array([*labels, UNKNOWN], object)
        for batch in batches:
            for piece in pieces(batch, size=max(1 << 12, 4 * PIECE_BYTES // max(len(labels), 4))):
                spoken = piece.column("_spoken").to_numpy(zero_copy_only=False)
                best, share = np.full(len(piece), len(labels)), np.zeros(len(piece))
                if spoken.any():
                    slots, starts = gram_slots(piece.column("text"), GRAM, BITS)
                    belief = sums_per_text(table[slots], starts)
                    best = np.where(spoken, belief.argmax(1), best)
                    share = np.where(spoken, 1 / np.exp(belief - belief.max(1, keepdims=True)).sum(1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(share)],
                    [*keep, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def document_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = docs.where(fold("doc_id", 3) != 1).select("text", F.col("lang").alias("label"))
    return predict_language(docs, labelled, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
