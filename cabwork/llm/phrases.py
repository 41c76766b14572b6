"""Phrases whose words stand together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.llm.storage import stored
from cabwork.llm.text_arrays import STEP, byte_codes, flat, mixed, pieces, powers, word_hashes
from cabwork.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
#: Bits of the filter of frequent fingerprints: 8 MB, whatever the corpus holds.
FILTER_BITS = 26
PIECE_BYTES = 4 << 20
#: The multiplier's inverse modulo 2**64.
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


class Words:
    """The words of a piece of a batch, ready to fingerprint every phrase in it."""

    def __init__(self, piece: pa.RecordBatch):
        data, offsets = flat(piece.column("text"))
        self.hashes, self.text = word_hashes(data, offsets, byte_codes(BLANKS + BREAKS))
        kind = np.zeros(256, np.uint8)
        kind[list(BLANKS)], kind[list(BREAKS)] = 1, 2
        kind = kind[data]
        first = kind == 0
        first[1:] &= kind[:-1] != 0
        edges = offsets[:-1][offsets[:-1] < len(data)]
        first[edges] = kind[edges] == 0
        starts = np.flatnonzero(first)
        # The words alone, each with a space after it: a phrase is one range of these bytes.
        solid = np.flatnonzero(kind == 0)
        self.starts = np.searchsorted(solid, starts) + np.arange(len(starts))
        self.data = np.full(len(solid) + len(starts), 32, np.uint8)
        word = np.cumsum(first[solid]) - 1
        self.data[np.arange(len(solid)) + word] = data[solid]
        capital = (self.data >= 65) & (self.data <= 90)
        self.data[capital] += 32
        self.ends = np.append(self.starts[1:], len(self.data)) - 1
        # Words of one part of a sentence share a number.
        self.part = np.cumsum(kind == 2, dtype=np.int64)[starts] + self.text if len(starts) else starts
        self.lang = piece.column("lang_hash").to_numpy().view(np.uint64)[self.text]
        place = powers(len(starts) + 1)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(self.hashes * place[:len(starts)], dtype=np.uint64)))
        self.back = np.full(len(starts) + 1, BACK, np.uint64)
        self.back[0] = 1
        self.back = np.multiply.accumulate(self.back)

    def phrases(self, n: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all phrases of ``n`` words whose parts may be frequent.

        A fingerprint is a difference of two prefix polynomials, set back to place 0, for one language.
        """
        at = np.arange(max(len(self.hashes) - n + 1, 0))
        at = at[self.part[at] == self.part[at + n - 1]]
        if frequent is not None and n > 1:
            shorter, prints = self.phrases(n - 1, None)
            known = np.zeros(len(self.hashes), bool)
            known[shorter] = in_filter(frequent, prints)
            at = at[known[at] & known[at + 1]]
        return at, mixed(mixed((self.sums[at + n] - self.sums[at]) * self.back[at] + np.uint64(n)) ^ self.lang[at])

    def texts(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words that begin with words ``at``."""
        starts, lengths = self.starts[at], self.ends[at + n - 1] - self.starts[at]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        data = self.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def in_filter(frequent: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints >> np.uint64(64 - FILTER_BITS)
    return (frequent[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_filter(counts: DataFrame, least: int) -> np.ndarray:
    """A bit for the fingerprints, ``print`` and ``n``, that are counted ``least`` times or more.

    Spark sets the bits, so at most the filter itself reaches the driver. The fuller it is, the more rare
    phrases pass; no frequent one is ever stopped.
    """
    slot = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    words = (counts.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
             .toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Words and phrases of up to four words with at least ``least`` occurrences in their language.

    ``docs`` has ``text`` and a non-null ``lang``. Returns ``lang, words, phrase, n``. Phrases grow by a word at a time:
    only those whose two shorter parts may be frequent are fingerprinted, and the shuffle adds up
    fingerprints, not texts. In the last pass each task keeps for a fingerprint a pointer to one occurrence,
    compares the others with it byte by byte, and sends the text once; counts by text are then exact.
    """
    docs = docs.select("text", "lang", F.xxhash64("lang").alias("lang_hash"))
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(None)

    def fingerprints(n: int, known):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, size=PIECE_BYTES):
                    prints, n_found = np.unique(Words(piece).phrases(n, known.value)[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n_found)], ["print", "n"])
        return run

    for n in range(1, LONGEST + 1):
        found = frequent_filter(docs.mapInArrow(fingerprints(n, frequent), "print long, n long"), least)
        frequent = context.broadcast(found if frequent.value is None else found | frequent.value)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size=PIECE_BYTES):
                words = Words(piece)
                for n in range(1, LONGEST + 1):
                    at, prints = words.phrases(n, frequent.value)
                    passed = in_filter(frequent.value, prints)
                    at, prints = at[passed], prints[passed]
                    _, pointer, group = np.unique(prints, return_index=True, return_inverse=True)
                    same = same_text(words, at, at[pointer][group], n)
                    times = np.bincount(group[same], minlength=len(pointer))
                    # Occurrences that only share the fingerprint are sent by themselves.
                    shown = np.concatenate((at[pointer], at[~same]))
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("lang").take(pa.array(words.text[shown])), pa.array(np.full(len(shown), n, np.int32)),
                         words.texts(shown, n).cast(pa.string()), pa.array(np.concatenate((times, np.ones((~same).sum(), np.int64))))],
                        ["lang", "words", "phrase", "n"])

    return (docs.mapInArrow(texts, "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def same_text(words: Words, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Whether the phrases of ``n`` words at ``a`` and ``b`` are equal, byte by byte, in the same language."""
    lengths = words.ends[a + n - 1] - words.starts[a]
    same = (lengths == words.ends[b + n - 1] - words.starts[b]) & (words.lang[a] == words.lang[b])
    rows = np.flatnonzero(same)
    lengths = lengths[rows]
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    differs = words.data[np.repeat(words.starts[a[rows]], lengths) + place] != words.data[np.repeat(words.starts[b[rows]], lengths) + place]
    if len(rows):
        same[rows] = ~np.logical_or.reduceat(differs, offsets)
    return same


def collocations(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Score phrases of two to four words by how closely they hold together: ``lang, phrase, a, l, r, score``.

    A-Z count as lower case. A phrase lies within a part of a sentence, is counted ``a`` times, and scores
    2000000 * a / (l + r), rounded down, where ``l`` and ``r`` count the two parts of its weakest cut, the first of equal ones.
    A phrase that lies in a longer one with at least 80% of its count is left out. A null text is
    empty and a null language ``und``; repeated rows count each time; other columns have no effect.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    known = stored(frequent_phrases(docs, least), "frequent-phrases")
    longer = known.where("words > 1").withColumn("_word", F.split("phrase", " "))

    def part(first, length):
        return F.array_join(F.slice("_word", first, length), " ")

    cuts = longer.select("lang", "words", "phrase", F.col("n").alias("a"), "_word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, size))))
    inside = (longer.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("_longer")))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.expr("_longer is null or 100 * cast(_longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")).drop("_longer"))


def document_phrases_job(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` closest phrases of every language, with the language's number of words."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = (docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang"))
             .agg(F.sum(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(docs).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
