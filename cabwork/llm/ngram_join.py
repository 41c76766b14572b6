"""Documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.llm.components import connected_components
from cabwork.llm.storage import stored
from cabwork.llm.text_arrays import byte_codes, flat, mixed, pieces, word_hashes
from cabwork.tables import read_table

#: Documents in one side of a matrix product.
BLOCK_ROWS = 1024
#: Cells of a dense strip of the incidence matrix.
STRIP_CELLS = 1 << 22
#: Parts of a set for each that similar sets need: the more there are to spare, the more parts
#: with one or two common shingles give no key, but the smaller all parts are.
SPARE_PARTS = Fraction(6, 5)
#: Rows of 64 bits in the filter that finds candidates' texts, however many there are.
FILTER_ROWS = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in rising order, and where each text begins.

    A text with fewer words has its whole sequence as one shingle.
    """
    hashes, text = word_hashes(*flat(texts), byte_codes())
    counts = np.bincount(text, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    at = np.arange(len(hashes)) - begins[text]
    starts = np.flatnonzero((at + words <= counts[text]) | (at == 0))
    short = counts[text[starts]] < words
    sums = np.zeros(len(starts), np.uint64)
    for k in range(words):
        inside = ~short | (k < counts[text[starts]])
        sums += np.where(inside, mixed(hashes[np.minimum(starts + k, len(hashes) - 1)] + np.uint64(k)), np.uint64(k))
    sums, text = mixed(sums), text[starts]
    order = np.lexsort((sums, text))
    sums, text = sums[order], text[order]
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    return sums[new], np.concatenate(([0], np.cumsum(np.bincount(text[new], minlength=len(texts)))))


class SizeBands:
    """Ranges of set sizes, so wide that similar sets lie in the same or in neighbouring bands."""

    def __init__(self, similarity: Fraction) -> None:
        self.similarity = similarity
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(int((tops[-1] + 1) / similarity))
        self.tops = np.array(tops)
        # Two sets of at most this size that are similar differ in fewer elements than there are parts.
        self.parts = np.array([ceil(SPARE_PARTS * (int((1 - similarity) / (1 + similarity) * 2 * t) + 1)) for t in tops])

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def differences(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """In how many elements a set of each size can differ from a similar one that is no larger than ``band`` allows."""
        low, high = self.similarity.numerator, self.similarity.denominator
        return (high - low) * (sizes + np.minimum(self.tops[band], sizes * high // low)) // (high + low)


def band_keys(sets: np.ndarray, starts: np.ndarray, bands: SizeBands, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which similar sets of a band meet, and the set of each key.

    Hash values are cut into more equal parts than similar sets can differ in.
    If they can differ in d elements, all but d parts are equal in both. So the
    fullest of the equal parts is among the d + 1 fullest of either set, and
    only these give a key. Where a set fills no more than d parts, all equal
    parts may be empty, so its smallest shingles are keys too: similar sets
    share one of them.
    """
    sizes = np.diff(starts)
    band = bands.of(sizes) + step
    parts, differ = bands.parts[band], bands.differences(sizes, band)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keep = differ[owner] > 0
    owner, values = owner[keep], sets[keep]
    if not len(owner):
        return np.zeros(0, np.uint64), owner
    part = ((values >> np.uint64(40)) * parts[owner].astype(np.uint64)) >> np.uint64(24)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    salt = mixed(band.astype(np.uint64) + np.uint64(1 << 32))
    part_owner = owner[first]
    keys = mixed(np.add.reduceat(mixed(values), first) + mixed(part[first]) + salt[part_owner])
    filled = np.bincount(part_owner, minlength=len(sizes))
    # Equal parts have equal keys, so ties in fullness fall alike in all sets.
    fullest = np.lexsort((keys, -np.diff(first, append=len(owner)), part_owner))
    rank = np.arange(len(first)) - (np.cumsum(filled) - filled)[part_owner]
    fullest = fullest[rank <= differ[part_owner]]
    place = np.arange(len(sets)) - np.repeat(starts[:-1], sizes)
    most = sizes * (bands.similarity.denominator - bands.similarity.numerator) // bands.similarity.denominator
    low = (filled <= differ)[owner] & (place[keep] <= most[owner])
    return (np.concatenate((keys[fullest], mixed(values[low] + salt[owner[low]] * np.uint64(3)))),
            np.concatenate((part_owner[fullest], owner[low])))


def set_hashes(sets: np.ndarray, starts: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each set, whatever the order of its elements; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(sets + np.uint64(salt)), dtype=np.uint64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def block_links(left: list[np.ndarray], right: list[np.ndarray] | None, top: int, bands: SizeBands) -> np.ndarray:
    """Which rows of two blocks are similar, as a boolean matrix; a block with itself if ``right`` is None.

    The document by shingle incidence of both blocks is multiplied strip by
    strip of columns, which adds up the overlaps. Pairs whose overlap is below
    the bound that their sizes set are dropped, as are pairs whose larger set
    belongs to another band.
    """
    rows = left if right is None else left + right
    sizes = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    n, split = len(rows), len(rows) if right is None else len(left)
    overlap = np.zeros((split, n if right is None else n - split), np.float32)
    width = max(1, STRIP_CELLS // n)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (begin, begin + width))
        strip = np.zeros((n, min(width, int(column[b - 1]) - begin + 1)), np.float32)
        strip[owner[a:b], column[a:b] - begin] = 1
        overlap += strip[:split] @ (strip if right is None else strip[split:]).T
    a, b = sizes[:split, None], (sizes if right is None else sizes[split:])[None, :]
    overlap = overlap.astype(np.int64)
    s = bands.similarity
    return (overlap * s.denominator >= s.numerator * (a + b - overlap)) & (bands.of(np.maximum(a, b)) == top)


def spanning_links(linked: np.ndarray, same: bool) -> list[tuple[int, int]]:
    """Few links with the same connected parts, as pairs of a row and a column.

    Every row and column is linked to one found before it, so there are fewer
    links than rows and columns.
    """
    out, left_rows, left_columns = [], set(np.flatnonzero(linked.any(1)).tolist()), np.ones(linked.shape[1], bool)
    while left_rows:
        queue = [left_rows.pop()]
        if same:
            left_columns[queue[0]] = False
        while queue:
            row = queue.pop()
            reached = np.flatnonzero(linked[row] & left_columns)
            left_columns[reached] = False
            out += [(row, c) for c in reached.tolist()]
            if same:
                queue += reached.tolist()
                left_rows.difference_update(reached.tolist())
            elif len(reached):
                rows = [r for r in np.flatnonzero(linked[:, reached].any(1)).tolist() if r in left_rows]
                left_rows.difference_update(rows)
                out += [(r, int(reached[np.argmax(linked[r, reached])])) for r in rows]
                queue += rows
    return out


def similar_documents(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Classes of similar documents: ``doc_id, n_shingles, component_id, n_links``.

    Two documents link when their sets of ``words``-word shingles have at least this
    Jaccard ``similarity``. ``component_id`` is the smallest ``doc_id`` reachable by links and
    ``n_links`` counts the different sets of shingles linked to the document's
    own. Documents without words have no links. Copies, in the sense of equal
    sets, are joined first and compared once. The others meet by keys of
    their parts; documents that meet, directly or through others, form a
    candidate class, whose overlaps are computed by blocks of 1024 documents.
    """
    bands = SizeBands(similarity)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets, starts = shingle_sets(piece.column("text"), words)
                sums = [set_hashes(sets, starts, k) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(starts)), *(pa.array(x.view(np.int64)) for x in sums)],
                    ["doc_id", "n_shingles", "h1", "h2"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # equal sets have equal keys, so a task sends them once
        for batch in batches:
            for piece in pieces(batch):
                sets, starts = shingle_sets(piece.column("text"), words)
                hashes = set_hashes(sets, starts, 1)
                _, first = np.unique(hashes, return_index=True)
                fresh = np.zeros(len(piece), bool)
                fresh[first] = ~np.isin(hashes[first], seen)
                seen = np.concatenate((seen, hashes[fresh]))
                for step in (0, 1):
                    found, owner = band_keys(sets, starts, bands, step)
                    found, owner = found[fresh[owner]], owner[fresh[owner]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), piece.column("doc_id").take(pa.array(owner)),
                         pa.array((bands.of(np.diff(starts)) + step)[owner].astype(np.int32)),
                         pa.array(np.full(len(owner), step == 0))], ["key", "doc_id", "band", "is_own"])

    docs = docs.select("doc_id", "text")
    own = stored(docs.mapInArrow(summarise, "doc_id long, n_shingles long, h1 long, h2 long"), "shingle-hashes")
    first = own.where("n_shingles > 0").groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("first_id"))
    members = stored(own.join(first, ["n_shingles", "h1", "h2"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "shingle-sets")

    firsts = members.where("doc_id != first_id").select("doc_id", "first_id")
    # The larger of two similar sets is in its own band; sets that only visit a band need not meet there.
    met = (docs.mapInArrow(keys, "key long, doc_id long, band int, is_own boolean")
           .withColumn("other", F.min(F.when(F.col("is_own"), F.col("doc_id"))).over(Window.partitionBy("key")))
           .where("doc_id != other")
           .select("band", "doc_id", "other").distinct())
    for side in ("doc_id", "other"):
        met = (met.join(firsts.withColumnRenamed("doc_id", side), side, "left")
               .withColumn(side, F.coalesce("first_id", side)).drop("first_id"))
    # A document stands in two bands, so classes of one band don't grow together through it.
    classes = connected_components(met.select(F.struct("band", "doc_id").alias("a"),
                                              F.struct("band", F.col("other").alias("doc_id")).alias("b")))
    classes = stored(classes.select("node.band", "node.doc_id", F.col("component.doc_id").alias("class")), "shingle-candidates")
    links = stored(candidate_links(docs, classes, words, bands), "shingle-links")
    joined = connected_components(links.where("other is not null").select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return (members.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
            .join(counts.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and some others, without a shuffle of ``docs``.

    Each id sets one bit by its hash. The bits are broadcast; they take at most ``FILTER_ROWS`` rows.
    """
    row = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_ROWS)).alias("_row")
    bit = F.expr("shiftleft(1L, cast(pmod(shiftrightunsigned(xxhash64(doc_id), 32), 64) as int))")
    bits = ids.select(row, bit.alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    return (docs.withColumns({"_row": row, "_bit": bit}).join(F.broadcast(bits), "_row")
            .where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*docs.columns))


def candidate_links(docs: DataFrame, classes: DataFrame, words: int, bands: SizeBands) -> DataFrame:
    """Links within candidate classes: ``doc_id, other, n_links``; ``other`` is null in rows that only count.

    A class of up to 1024 documents is one product. A larger one is dealt into
    blocks, and each pair of blocks is a product of its own.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values, starts = shingle_sets(piece.column("text"), words)
                ends = (starts * 8).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(ends), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("places"), packed],
                                                 ["doc_id", "places", "shingles"])

    sizes = classes.groupBy("band", "class").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    places = (classes.join(sizes, ["band", "class"]).groupBy("doc_id")
              .agg(F.collect_list(F.struct("band", "class", "blocks")).alias("places")))
    rows = (likely_among(docs, classes).join(places, "doc_id").select("doc_id", "places", "text")
            .mapInArrow(sets, places.select("doc_id", "places", F.lit(b"").alias("shingles")).schema)
            .select("doc_id", F.explode("places").alias("place"), "shingles").select("doc_id", "place.*", "shingles")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "band", "class", "block", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j"), "shingles"))

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        # A row that the table holds twice is no link of its own.
        group = group.drop_duplicates(["doc_id", "shingles"]).sort_values("doc_id")
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        ids, left = group["doc_id"].to_numpy(), group["block"].to_numpy() == i
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        if i != j and not (len(a) and len(b)):
            return pd.DataFrame({"doc_id": [], "other": [], "n_links": []}).astype({"doc_id": int, "other": "Int64", "n_links": int})
        linked = block_links([sets[k] for k in a], None if i == j else [sets[k] for k in b], group["band"].iloc[0], bands)
        if i == j:
            np.fill_diagonal(linked, False)
            b = a
        out = [(ids[a[r]], ids[b[c]], 0) for r, c in spanning_links(linked, i == j)]
        out += [(ids[k], None, n) for k, n in zip(a, linked.sum(1)) if n]
        if i != j:
            out += [(ids[k], None, n) for k, n in zip(b, linked.sum(0)) if n]
        return pd.DataFrame(out, columns=["doc_id", "other", "n_links"]).astype({"other": "Int64"})

    return rows.groupBy("band", "class", "i", "j").applyInPandas(multiply, "doc_id long, other long, n_links long")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), 3, Fraction(9, 10))
