"""Removing long passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.llm.storage import stored
from cabwork.llm.text_arrays import STEP, flat, mixed, pieces
from cabwork.tables import read_table

ANCHOR = 24


def rolling_hashes(values: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of the bytes from every place on, for each length; strings are joined from halves."""
    out = [np.zeros(len(values), np.uint64) for _ in lengths]
    done, power, size = [0] * len(lengths), values, 1
    while size <= max(lengths):
        weight = np.uint64(pow(int(STEP), size, 1 << 64))
        for k, length in enumerate(lengths):
            if length & size:
                place = power[done[k]:]
                out[k] = out[k][:len(place)] * weight + place
                done[k] += size
        power = power[:max(len(power) - size, 0)] * weight + power[size:]
        size *= 2
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Windows:
    """All strings of ``length`` bytes in some texts, in runs that share an anchor.

    The anchor of a string is the smallest hash among its parts of 24 bytes, so
    equal strings have equal anchors wherever they are. ``at`` is the place of each
    string, ``hashes`` its hash and ``run`` its run; ``anchor``, ``content`` and ``text`` describe runs.
    Runs of equal content hold the same strings.
    """

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.data, self.offsets = flat(texts)
        codes = mixed(np.arange(1, 257, dtype=np.uint64))
        none = np.zeros(0, np.uint64)
        self.at, self.hashes, self.run, self.anchor, self.content = none.astype(int), none, none.astype(int), none, none
        self.text = none.astype(int)
        if len(self.data) < length:
            return
        parts, whole = rolling_hashes(codes[self.data], (ANCHOR, length))
        least = sliding_minimum(mixed(parts), length - ANCHOR + 1)
        inside = np.ones(len(whole), bool)
        for end in self.offsets[1:-1]:
            inside[max(end - length + 1, 0):end] = False
        self.at = np.flatnonzero(inside)
        if not len(self.at):
            return
        self.hashes, least = mixed(whole[self.at]), least[self.at]
        new = np.ones(len(self.at), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(self.at) > 1)
        edges = np.searchsorted(self.at, self.offsets[1:-1])
        new[edges[edges < len(new)]] = True
        first = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        self.anchor = least[first]
        place = (np.arange(len(new)) - first[self.run]).astype(np.uint64)
        self.content = mixed(np.add.reduceat(mixed(self.hashes + place), first))
        self.text = np.searchsorted(self.offsets, self.at[first], "right") - 1


def listed(keys: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each key is in the list of its text; a null list is empty."""
    lengths = np.array([len(x) if x.is_valid else 0 for x in lists]) if lists.null_count else np.diff(lists.offsets.to_numpy())
    if not lengths.sum():
        return np.zeros(len(keys), bool)
    known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    salt = mixed(np.arange(1, len(lists) + 1, dtype=np.uint64))
    return np.isin(keys ^ salt[text], known ^ np.repeat(salt, lengths))


def without_repeats(docs: DataFrame, length: int, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts in a smaller ``doc_id``.

    Returns columns ``keep`` and ``n_bytes, n_removed, n_spans, kept``, the last with the remaining
    bytes. Rows without a ``doc_id`` stay as they are.
    Overlapping strings count, strings are judged on the input, and none
    crosses documents. A null text is empty; texts under ``length`` bytes stay as
    they are.

    Runs of strings with one anchor meet first. A run whose content an earlier
    document has is dropped as a whole. Only where contents differ under one
    anchor, as at the ends of a passage, the single strings meet as well.
    """
    # Both joins below read the same columns and rows, so the texts are shuffled once.
    docs = docs.select(*dict.fromkeys(["doc_id", "text", *keep]))
    nameless, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                w = Windows(piece.column("text"), length)
                _, one = np.unique(w.anchor ^ w.content ^ mixed(w.text.astype(np.uint64)), return_index=True)
                one.sort()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.anchor[one].view(np.int64)), pa.array(w.content[one].view(np.int64)),
                     piece.column("doc_id").take(pa.array(w.text[one]))], ["anchor", "content", "doc_id"])

    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    met = (docs.select("doc_id", "text").mapInArrow(runs, "anchor long, content long, doc_id long")
           .withColumn("first_content", F.min("content").over(same_anchor))
           .withColumn("last_content", F.max("content").over(same_anchor))
           .withColumn("first_id", F.min("doc_id").over(same_run))
           .withColumn("whole", F.col("doc_id") > F.col("first_id"))
           .where(F.col("whole") | (F.col("first_content") != F.col("last_content")))
           .select("doc_id", F.col("anchor").bitwiseXOR(F.col("content")).alias("key"), "whole"))
    met = stored(met, "repeat-runs")
    by_document = met.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("whole"), F.col("key"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("partly"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                w = Windows(piece.column("text"), length)
                partly = listed(w.anchor ^ w.content, w.text, piece.column("partly"))[w.run]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.hashes[partly].view(np.int64)), piece.column("doc_id").take(pa.array(w.text[w.run[partly]]))],
                    ["string", "doc_id"])

    single = (docs.join(by_document.where(F.size("partly") > 0).select("doc_id", "partly"), "doc_id")
              .mapInArrow(strings, "string long, doc_id long")
              .withColumn("first_id", F.min("doc_id").over(Window.partitionBy("string")))
              .where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("string").alias("strings")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                w = Windows(piece.column("text"), length)
                keys = w.anchor ^ w.content
                gone = listed(keys, w.text, piece.column("whole"))[w.run]
                some = np.flatnonzero(listed(keys, w.text, piece.column("partly"))[w.run] & ~gone)
                gone[some] = listed(w.hashes[some], w.text[w.run[some]], piece.column("strings"))
                begins = np.zeros(len(w.data) + 1, np.int32)
                begins[w.at[gone] + 1] = 1
                begins = np.cumsum(begins)
                covered = begins[1:] > begins[np.maximum(np.arange(len(w.data)) - length + 1, 0)]
                opens = covered.copy()
                opens[1:] &= ~covered[:-1]
                edges = w.offsets[:-1][w.offsets[:-1] < len(covered)]
                opens[edges] = covered[edges]
                removed, spans = (np.concatenate(([0], np.cumsum(x)))[w.offsets] for x in (covered, opens))
                ends = (w.offsets - removed).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(ends), pa.py_buffer(w.data[~covered])])
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in keep), *(pa.array(np.diff(x)) for x in (w.offsets, removed, spans)), kept],
                    [*keep, "n_bytes", "n_removed", "n_spans", "kept"])

    counts = {c: F.lit(0).cast("long") for c in ("n_bytes", "n_removed", "n_spans")}
    schema = docs.select(*keep).withColumns({**counts, "kept": F.lit(b"")}).schema
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    untouched = nameless.select(*keep, F.octet_length(whole).cast("long").alias("n_bytes"),
                                *(counts[c].alias(c) for c in ("n_removed", "n_spans")), whole.alias("kept"))
    return (docs.join(by_document, "doc_id", "left").join(single, "doc_id", "left").mapInArrow(cut, schema)
            .unionByName(untouched))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier one has."""
    return without_repeats(read_table(spark, tables_dir, "documents"), 50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
