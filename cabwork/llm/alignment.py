"""Aligning the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.llm.storage import stored
from cabwork.llm.text_arrays import pieces
from cabwork.tables import read_table

#: Token ends that one piece of a merge takes from both sides together.
MERGE_WORK = 1 << 16
#: A single space, or the first of several, behind a visible character and not at the end of a text.
WORD_CUT = re.compile(r" (?<=\S )(?!\Z)")
#: A task that remembers the tokens of more characters of distinct words forgets them and starts afresh.
KNOWN_CHARS = 1 << 21


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two rising lists so that every piece merges ``work`` of their values.

    A binary search along each diagonal of the merge finds how many values of either side come before
    it; of equal values that of ``a`` comes first. All diagonals are searched at once.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = np.flatnonzero(open_)
        before = a[middle[at]] <= b[diagonal[at] - middle[at] - 1]
        low[at[before]] = middle[at[before]] + 1
        high[at[~before]] = middle[at[~before]]
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = MERGE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both rising lists hold.

    The merge is cut into independent pieces of equal work. A cut can part two equal values, the last
    of ``a`` before it and the first of ``b`` after it; these are joined again.
    """
    cut_a, cut_b = merge_cuts(a, b, work)
    found = []
    for i, j, i_end, j_end in zip(cut_a, cut_b, cut_a[1:], cut_b[1:]):
        _, x, y = np.intersect1d(a[i:i_end], b[j:j_end], assume_unique=True, return_indices=True)
        found.append((x + i, y + j))
        if i_end and j_end < len(b) and a[i_end - 1] == b[j_end]:
            found.append(([i_end - 1], [j_end]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side).astype(np.int64) for side in zip(*found))


def parts(text: str, size: int = 0) -> list[str]:
    """A text in parts of at least ``size`` characters, without the spaces at which it was cut; by default, its words.

    Both tokenizers begin a new token at such a space, so the tokens of the
    parts, each read behind a space, are those of the text.
    """
    if not size:
        return WORD_CUT.split(text)
    out, start = [], 0
    while cut := WORD_CUT.search(text, start + size):
        out.append(text[start:cut.start()])
        start = cut.end()
    return [*out, text[start:]]


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Printable Latin-1 characters stand for their own byte; the others are numbered from 256.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}
    names = (tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size()))
    return [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]


def piece_tokens(model) -> list[bytes]:
    """The bytes of every piece of a sentence-piece vocabulary."""
    names = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(name[1:-1], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)]


def group_texts(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, last: np.ndarray,
                names: np.ndarray) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2``.

    ``a`` and ``b`` hold the ids of all texts; a group ends with tokens ``end_a`` and ``end_b``, and ``last`` has
    the last group of each text. ``names[s, id]`` is an id followed by separator s of ``,|;`` or by none.
    """
    group_a = np.repeat(np.arange(len(end_a)), np.diff(end_a, prepend=-1))
    group_b = np.repeat(np.arange(len(end_b)), np.diff(end_b, prepend=-1))
    place_a = np.arange(len(a)) + np.concatenate(([0], end_b + 1))[group_a]
    place_b = np.arange(len(b)) + end_a[group_b] + 1
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[end_a]], mark[place_b[end_b]], mark[place_b[end_b[last]]] = 1, 2, 3
    words = names[mark, ids].tolist()
    ends = (place_b[end_b[last]] + 1).tolist()
    return ["".join(words[i:j]) for i, j in zip([0, *ends], ends)]


class KnownWords:
    """The aligned tokens of distinct words, each encoded once.

    ``place`` numbers the words. By that number, ``n_a`` and ``n_b`` count a word's tokens, ``groups`` has its groups
    as text, and ``links`` holds its links from ``starts`` on. A word that a tokenizer changes has no tokens.
    """

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.n_a, self.n_b, self.links = (np.zeros(0, np.int64) for _ in range(3))
        self.starts = np.zeros(1, np.int64)
        self.chars = 0

    def add(self, new: list[str], n_a: np.ndarray, n_b: np.ndarray, groups: list[str], n_links: np.ndarray,
            links: np.ndarray) -> None:
        self.place.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        self.n_a, self.n_b, self.links = (np.concatenate(x) for x in ((self.n_a, n_a), (self.n_b, n_b), (self.links, links)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(n_links)))
        self.chars += sum(map(len, new))


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, keep: list[str],
                   known_chars: int = KNOWN_CHARS) -> DataFrame:
    """Encode every text with two tokenizers and group the tokens that cover the same bytes.

    Returns ``keep``, the numbers of tokens ``n_a`` and ``n_b``, ``groups`` as ``a1,a2|b1;a3|b2`` and ``links``:
    for each place where a token of both ends, their ids as ``a * vocabulary size of b + b``. A is a
    byte-level tokenizer (JSON) that reads a space and the text, B a sentence-piece model that
    adds the space; no token of either may hold a space behind another character.
    Null and empty texts, and those that either tokenizer changes, have no tokens.
    Every task encodes a recurring word once, until it remembers ``known_chars`` characters of distinct words.
    Repeated rows are kept; an empty table gives an empty one; other columns have no effect.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        # Two vocabularies, whatever the corpus holds.
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_a"), F.lit(0).cast("long").alias("n_b"),
                         F.lit("").alias("groups"), F.array().cast("array<long>").alias("links")).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_str(models.value[0]), SentencePieceProcessor(model_proto=models.value[1])
        first.encode_special_tokens = True
        bytes_a, bytes_b = byte_level_tokens(first), piece_tokens(second)
        size_a, size_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
        names = np.array([[f"{k}{s}" for k in range(max(len(bytes_a), len(bytes_b)))] for s in (",", "|", ";", "")], object)

        def learn(known: KnownWords, new: list[str]) -> None:
            ids_a, ids_b, whole = [], [], []
            encoded = first.encode_batch_fast([" " + w for w in new], add_special_tokens=False)
            for k, (word, e, b) in enumerate(zip(new, encoded, second.encode(new, num_threads=1))):
                a, data = e.ids, (" " + word).encode()
                if b"".join(map(bytes_a.__getitem__, a)) == data == b"".join(map(bytes_b.__getitem__, b)):
                    ids_a.append(a)
                    ids_b.append(b)
                    whole.append(k)
            n_a, n_b, n_links = (np.zeros(len(new), np.int64) for _ in range(3))
            groups, links = np.full(len(new), "", object), np.zeros(0, np.int64)
            if whole:
                n_a[whole], n_b[whole] = [len(x) for x in ids_a], [len(x) for x in ids_b]
                a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
                # Both sides cover the same bytes, so the ends of all words can follow each other.
                end_a, end_b = common_ends(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
                last = np.searchsorted(end_a, np.cumsum(n_a[whole]) - 1)
                n_links[whole] = np.diff(last, prepend=-1)
                groups[whole] = group_texts(a, b, end_a, end_b, last, names)
                links = a[end_a] * len(bytes_b) + b[end_b]
            known.add(new, n_a, n_b, groups.tolist(), n_links, links)

        known = KnownWords()
        for batch in batches:
            for piece in pieces(batch):
                cut = [parts(text) if text else [] for text in piece.column("text").to_pylist()]
                if known.chars > known_chars:
                    known = KnownWords()
                if new := list(set(chain.from_iterable(cut)).difference(known.place)):
                    learn(known, new)
                at = [list(map(known.place.__getitem__, text)) for text in cut]
                # One changed word leaves its whole text without tokens.
                at = [text if all(map(known.groups.__getitem__, text)) else [] for text in at]
                groups = [";".join(map(known.groups.__getitem__, text)) for text in at]
                ends = np.cumsum([0, *map(len, at)])
                at = np.fromiter(chain.from_iterable(at), np.int64, ends[-1])
                n_links = known.starts[at + 1] - known.starts[at]
                n_a, n_b, n = (np.append(0, np.cumsum(x))[ends] for x in (known.n_a[at], known.n_b[at], n_links))
                before = np.cumsum(n_links) - n_links
                links = known.links[np.arange(n[-1]) + np.repeat(known.starts[at] - before, n_links)]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in keep), pa.array(np.diff(n_a)), pa.array(np.diff(n_b)),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(n.astype(np.int32)), pa.array(links))],
                    [*keep, "n_a", "n_b", "groups", "links"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame, piece_ids: int, row: str) -> DataFrame:
    """Add how common each text's links are: ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a link is how often the table holds its pair of ids. ``count_sum`` adds up the counts; ``n_best``
    counts the links that no other pair with the same B id outnumbers. ``aligned`` is read several times;
    its column ``row`` must tell all rows apart, and is left out of the result.
    """
    links = aligned.select(row, F.explode("links").alias("link"))
    same_b = Window.partitionBy(F.col("link") % piece_ids)
    # Of two tokens that end together one is the end of the other, so there are fewer
    # pairs than the vocabularies have bytes, however large the corpus is.
    pairs = links.groupBy("link").count().select(
        "link", "count", (F.col("count") == F.max("count").over(same_b)).cast("long").alias("best"))
    sums = links.join(F.broadcast(pairs), "link").groupBy(row).agg(
        F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.drop("links").join(sums, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])


def aligned_documents_job(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    ``tokenizers_dir`` holds the vocabularies; by default the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    piece_file = os.path.join(folder, "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    aligned = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), piece_file, ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_links = F.size("links").cast("long")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
                                 digest.alias("groups_sha256"), "links", F.monotonically_increasing_id().alias("row")),
                  "aligned-tokens")
    return with_link_counts(kept, SentencePieceProcessor(model_file=piece_file).get_piece_size(), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
