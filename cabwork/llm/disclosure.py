"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.storage import stored
from cabwork.tables import read_table

#: What each kind of personal data looks like. Repetitions give nothing back, so that
#: long texts take time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)(?:\.|$)){4}$"
TERM = r"\p{L}[\p{L}\p{N}]{2,}"
NOT_IN_WORD = r"[\p{L}\p{N}]"
#: Characters on each side of an entity in which its terms are looked for.
REACH = 80
#: Different passages in which a term must stand beside an entity before it can give it away.
PASSAGES = 3
#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95


def passes(kind: str, match: Column) -> Column:
    """Whether a match is what it looks like: ranges of addresses, lengths, check digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(BYTE_PARTS)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        # From the right, every second digit counts twice, less 9 where that has two digits.
        value = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
        checksum = F.aggregate(value, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)
    return F.lit(True)


def cut_at(text: Column, pattern: Column | str) -> Column:
    """A text cut at all matches: ``before, match, after`` for each; the last has no match and no ``after``.

    The arrays are made outside of any lambda, so each is made once and not for each match.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps = F.split(text, pattern, -1)
    return F.arrays_zip(gaps.alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.slice(gaps, F.lit(2), F.length(text) + 1).alias("after"))


def matches(text: Column, pattern: Column | str) -> Column:
    """All matches from left to right: ``start, end, match, before, after``.

    Places count code points from 0. ``before`` and ``after`` are the texts up to the neighbouring matches.
    Matches and the pieces between them take turns, so their lengths give the places.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")

    def add(state: Column, cut: Column) -> Column:
        start = state["at"] + F.length(cut["before"])
        end = start + F.length(cut["match"])
        span = F.struct(start.alias("start"), end.alias("end"), cut["match"].alias("match"),
                        cut["before"].alias("before"), cut["after"].alias("after"))
        return F.when(cut["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    found = F.aggregate(cut_at(text, pattern), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.regexp_like(text, pattern if isinstance(pattern, Column) else F.lit(pattern)), found).otherwise(none)


def surroundings(match: Column) -> Column:
    """The whole words near a match, in lower case and once each."""
    before = F.when(F.length(match["before"]) > REACH, F.regexp_replace(
        F.substring(match["before"], -REACH, REACH), rf"^{NOT_IN_WORD}+", "")).otherwise(match["before"])
    after = F.when(F.length(match["after"]) > REACH, F.regexp_replace(
        F.substring(match["after"], 1, REACH), rf"{NOT_IN_WORD}+$", "")).otherwise(match["after"])
    return F.array_distinct(F.regexp_extract_all(F.lower(F.concat(before, F.lit(" "), after)), F.lit(TERM), F.lit(0)))


def base_entities(text: Column) -> Column:
    """All entities of a text, by kind and place: ``kind, start, end, entity, words``.

    ``entity`` is a hash of the value, so that no personal data is kept.
    """
    def of_kind(kind: str) -> Column:
        real = F.filter(matches(text, PATTERNS[kind]), lambda m: passes(kind, m["match"]))
        return F.coalesce(F.transform(real, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.xxhash64(F.lit(kind), F.lower(m["match"])).alias("entity"), surroundings(m).alias("words"))),
            F.array().cast("array<struct<kind:string,start:int,end:int,entity:bigint,words:array<string>>>"))

    return F.concat(*(of_kind(kind) for kind in KINDS))


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Terms that give entities away: ``entity, term, disclosure``.

    ``docs`` has all texts; ``entities`` has ``row``, ``entity`` and the ``words`` around it. An entity that ``n`` of
    ``N`` texts hold carries log(N/n) of information. ``disclosure`` is the share of it that the term carries too: their
    pointwise mutual information over the entity's information. It is 1 where the term never comes
    without the entity and 0 where the two are independent.
    """
    total = max(docs.count(), 2)
    held = entities.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    # A term needs several passages, and so does its entity.
    often = (entities.groupBy("entity").agg(F.countDistinct(F.xxhash64("words")).alias("passages"))
             .where(F.col("passages") >= PASSAGES).select("entity"))
    together = (entities.join(often, "entity", "left_semi").select("entity", F.xxhash64("words").alias("passage"), F.explode("words").alias("term"))
                .groupBy("entity", "term", "passage").agg(F.count("*").alias("n"))
                .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("passages"))
                .where(F.col("passages") >= PASSAGES).join(held, "entity").where(F.col("n_entity") < total))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    common = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    both = F.least("n_both", "n_term", "n_entity")
    return (together.join(common, "term")
            .withColumn("disclosure", F.log(F.lit(float(total)) * both / (F.col("n_term") * F.col("n_entity")))
                        / (log(total) - F.log("n_entity")))
            .where(F.col("disclosure") >= GENERALISE).select("entity", "term", "disclosure"))


def masked(text: Column, pattern: Column | str, new_text) -> Column:
    """``text`` with ``new_text(match)`` in place of each match."""
    return F.array_join(F.transform(cut_at(text, pattern), lambda cut: F.concat(
        cut["before"], F.when(cut["match"].isNull(), "").otherwise(new_text(cut["match"])))), "")


def term_pattern(terms: Column) -> Column:
    """Matches each of some terms as a whole word, in any case."""
    return F.concat(F.lit(rf"(?iu)(?<!{NOT_IN_WORD})(?:"), F.array_join(F.array_sort(terms), "|"), F.lit(rf")(?!{NOT_IN_WORD})"))


def sanitised(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Find personal data and the terms that give it away: ``keep``, ``spans`` and ``clean_text``.

    ``spans`` lists ``kind, start, end`` in code points, end exclusive, by kind (email, ip, card, phone, term) and place.
    A term is marked in every text that holds an entity which it gives away; what it tells is learned
    from all texts (see :func:`disclosing_terms`). In ``clean_text`` an entity becomes its kind, and a term the word
    ``<term>`` or, from a disclosure of 0.95 on, nothing. Null and empty texts have no spans and stay as they are.
    Repeated rows are kept, each with the same spans. An empty table gives an empty one.
    """
    docs = docs.select(F.struct(*keep).alias("kept"), "text")
    spans = base_entities(F.coalesce("text", F.lit("")))
    found = stored(docs.select("kept", "text", spans.alias("entities"))
                   .select(F.monotonically_increasing_id().alias("row"), "kept", "text", "entities"), "personal-data")
    entities = found.where(F.size("entities") > 0).select("row", F.explode("entities").alias("e")).select(
        "row", "e.entity", "e.words")
    terms = stored(disclosing_terms(docs, entities), "disclosing-terms")
    by_entity = terms.groupBy("entity").agg(
        F.collect_list(F.when(F.col("disclosure") < REMOVE, F.col("term"))).alias("vague"),
        F.collect_list(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("gone"))
    by_row = (entities.select("row", "entity").distinct().join(by_entity, "entity").groupBy("row")
              .agg(F.array_distinct(F.flatten(F.collect_list("vague"))).alias("vague"),
                   F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))
    span = "array<struct<kind:string,start:int,end:int>>"
    with_data = (found.where(F.size("entities") > 0).join(by_row, "row", "left")
                 .select("kept", "text", F.transform("entities", lambda e: F.struct(e["kind"], e["start"], e["end"])).cast(span).alias("spans"),
                         *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("vague", "gone")))
                 .withColumn("spans", F.when(F.size(F.concat("vague", "gone")) == 0, F.col("spans")).otherwise(F.concat(
                     "spans", F.transform(matches(F.col("text"), term_pattern(F.concat("vague", "gone"))), lambda m: F.struct(
                         F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))))
                 .withColumn("clean_text", F.col("text")))
    # One column after the other: nested in each other, they would repeat all work for each use.
    for terms, word in (("gone", ""), ("vague", "<term>")):
        with_data = with_data.withColumn("clean_text", F.when(F.size(terms) == 0, F.col("clean_text")).otherwise(
            masked(F.col("clean_text"), term_pattern(F.col(terms)), lambda m, word=word: F.lit(word))))
    for kind in KINDS:
        with_data = with_data.withColumn("clean_text", masked(
            F.col("clean_text"), PATTERNS[kind], lambda m, kind=kind: F.when(passes(kind, m), f"<{kind}>").otherwise(m)))
    without = found.where(F.size("entities") == 0).select("kept", F.array().cast(span).alias("spans"), F.col("text").alias("clean_text"))
    return with_data.select("kept", "spans", "clean_text").unionByName(without).select("kept.*", "spans", "clean_text")


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    found = sanitised(read_table(spark, tables_dir, "documents"), ["doc_id"])
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
