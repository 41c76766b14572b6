"""Hashed character n-grams of texts, and their counts per class over a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwork.llm.text_arrays import STEP, flat, mixed, pieces


def gram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all n-grams of lower-cased characters, and where each text's hashes begin.

    A space is put before and after each text. The last entry of the second
    array is the number of hashes.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    texts = pc.binary_join_element_wise(pa.scalar(" " * (n // 2), pa.large_string()), texts,
                                        pa.scalar(" " * (n // 2), pa.large_string()),
                                        pa.scalar("", pa.large_string()))
    data, _ = flat(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    grams = np.zeros(max(len(chars) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = grams * STEP + chars[k:len(grams) + k]
    # The last n-1 places of a text would reach into the next one.
    whole = np.ones(len(grams), bool)
    for k in range(1, n):
        at = ends - k
        whole[at[(at >= 0) & (at < len(grams))]] = False
    counts = np.maximum(np.diff(ends, prepend=0) - n + 1, 0)
    return mixed(grams[whole]), np.concatenate(([0], np.cumsum(counts)))


def gram_slots(texts: pa.Array, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``gram_hashes``, with the first ``bits`` bits of each hash as its slot."""
    hashes, starts = gram_hashes(texts, n)
    return (hashes >> np.uint64(64 - bits)).astype(np.int32), starts


def sums_per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` that belong to each text; 0 where there are none."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]))
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


def class_counts(rows: DataFrame, n: int, bits: int) -> DataFrame:
    """Occurrences of every n-gram slot per class: ``label``, ``slot``, ``n``.

    ``rows`` has a text and a non-null string ``label``. Every task adds up its
    own texts first, so it sends each slot of a class once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch):
                slots, starts = gram_slots(piece.column("text"), n, bits)
                text = np.repeat(np.arange(len(piece)), np.diff(starts))
                labels = piece.column("label").dictionary_encode()
                code = labels.indices.to_numpy()[text]
                for k, label in enumerate(labels.dictionary.to_pylist()):
                    found.setdefault(label, np.zeros(1 << bits, np.int64))
                    found[label] += np.bincount(slots[code == k], minlength=1 << bits)
        for label, counts in found.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(counts[slots])],
                ["label", "slot", "n"])

    return (rows.select("text", "label").mapInArrow(count, "label string, slot int, n long")
            .groupBy("label", "slot").agg(F.sum("n").alias("n")))


def count_matrix(counts: DataFrame, bits: int) -> tuple[list[str], np.ndarray]:
    """The classes in order and their counts by slot: at most 2**bits numbers for each class."""
    table = counts.toArrow()
    labels = sorted(pc.unique(table["label"]).to_pylist())
    out = np.zeros((len(labels), 1 << bits))
    rows = pc.index_in(table["label"], pa.array(labels, pa.string())).to_numpy()
    out[rows, table["slot"].to_numpy()] = table["n"].to_numpy()
    return labels, out
