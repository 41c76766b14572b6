"""Mixing text sources to target weights, by drawing fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.llm.storage import stored, with_starts
from cabwork.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
MOST_REPEATS = 3
OUTPUT_SHARDS = 1024
#: Two primes: a source's block count can't be a multiple of both.
STRIDES = (2147483629, 2147483587)
RUN = 1 << 14


def word_count(column: str):
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words each source should give: ``source, source_no, source_size, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    words of the corpus. No target exceeds three times its source; what is cut
    off goes to the others by weight. All sources below their limit then get
    the same number of words per unit of weight, and this level is the highest
    one found when sources are set to their limits one after the other.
    """
    name_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_limit_per_weight", "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = MOST_REPEATS * F.col("source_size")
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(name_order) - 1)
            .withColumn("_weight", F.col("source_no") % 3 + 1)
            .withColumn("_limit_per_weight", limit / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                        / F.sum("_weight").over(rest))
            .withColumn("target", F.least(limit.cast("double"), F.max("_level").over(everything) * F.col("_weight")))
            .select("source", "source_no", "source_size", "target"))


def drawn_blocks(targets: DataFrame, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """The mix as slots: ``source_no, repeat, block, take, shard``.

    The slots of a source go through its blocks in a pseudorandom order, again
    from the start once all are used, until its target is met; the last slot
    takes only the first words of its block. Each slot falls into one output
    shard by a hash, so the counts of a source over the shards are a
    multinomial draw, while its total stays fixed.
    """
    full = F.col("blocks") - 1  # all but the last block, which may be short and always comes last
    stride = F.when(full % STRIDES[0] != 0, STRIDES[0]).otherwise(STRIDES[1])
    order = ((F.col("slot") * (stride % full) + F.pmod(F.xxhash64("source_no", "repeat"), full)) % full)
    runs = (targets.where("source_size > 0")
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK).cast("long"))
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
            .withColumn("left", F.least("source_size", F.col("words") - F.col("repeat") * F.col("source_size")))
            .where("left > 0")
            .withColumn("used", F.ceil(F.col("left") / BLOCK).cast("long"))
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("used") - 1) / RUN))))
            .repartition("source_no", "repeat", "run"))
    return (runs.withColumn("slot", F.explode(F.sequence(F.col("run") * RUN,
                                                        F.least(F.col("used"), (F.col("run") + 1) * RUN) - 1)))
            .withColumn("block", F.when(F.col("slot") == full, full).otherwise(order))
            .select("source_no", "repeat", "block",
                    F.least(F.lit(BLOCK), F.col("left") - F.col("slot") * BLOCK).alias("take"),
                    F.pmod(F.xxhash64("source_no", "repeat", "slot"), F.lit(shards)).cast("int").alias("shard")))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents a mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words. Returns the documents
    with their source's size and target and their first word's place in it,
    and the pieces taken: ``source_no``, ``start`` (together they name a
    document), ``repeat``, ``shard`` and the word range ``first`` to ``last``, counted from 0
    and without the end. A document without words gives no piece.
    """
    docs = stored(docs.select("doc_id", "source", "size"), "mix-sizes")
    targets = stored(source_targets(docs), "mix-targets")
    placed = stored(with_starts(
        docs.join(targets, docs["source"].eqNullSafe(targets["source"])).drop(targets["source"]),
        ["source_no"], ["doc_id", "size"], F.col("size"), "start"), "mix-places")
    parts = (placed.where("size > 0").select(
        "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("size") - 1) / BLOCK)))
        .alias("block")))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK + F.col("take"))
    # The blocks grow with the corpus, but the planner takes the exploded table for a tiny one.
    taken = (parts.join(drawn_blocks(targets).hint("merge"), ["source_no", "block"])
             .select("source_no", "start", "repeat", "shard", (begin - F.col("start")).alias("first"),
                     (end - F.col("start")).alias("last"))
             .where("first < last"))
    return placed, taken


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: one row for each time a document is taken.

    ``doc_id`` names a row of ``docs``. A row holds the words taken in that turn, in
    their order; ``n_chars`` follows the new text. A document that no block
    reached is left out.
    """
    placed, taken = mix(docs.select("doc_id", "source", word_count("text").alias("size")))
    turns = (taken.groupBy("source_no", "start", "repeat")
             .agg(F.sum(F.col("last") - F.col("first")).alias("_taken"),
                  F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_ranges"))
             .join(placed.where("size > 0").select("doc_id", "source_no", "start", F.col("size").alias("_size")),
                   ["source_no", "start"])
             .select("doc_id", "_size", "_taken", "_ranges"))
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    part = F.array_join(F.flatten(F.transform("_ranges", lambda r: F.slice(
        F.col("_words"), (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")))), "")
    joined = docs.join(turns, "doc_id").withColumn("_words", F.when(F.col("_taken") < F.col("_size"), words))
    text = F.when(F.col("_taken") < F.col("_size"), part).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} \
        if "n_chars" in docs.columns else {"text": text}
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    placed, taken = mix(docs.select("doc_id", "source", word_count("text").alias("size")))
    sums = taken.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return (placed.withColumn("_place", F.when(F.col("size") > 0, F.col("start")))
            .join(sums.withColumnRenamed("start", "_place"), ["source_no", "_place"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))
