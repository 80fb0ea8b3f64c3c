"""Removal of lines that repeat an earlier line, exactly or but for one word.

The earliest line stays.  Near copies are found by their deletion neighbourhoods: a line is
entered under a hash of itself and of each variant that lacks one word, and lines with equal
variants are compared word by word.  Only lines that share their first or last half with
another one are entered, as two lines one edit apart always do.  All work is done by DataFrame
and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Lines without a letter or digit stay if they have fewer marks: closing brackets, rules, empty lines.
MIN_MARKS = 5
#: Lines from this length on are also compared for near copies.
MIN_NEAR_WORDS = 8

_FIRST = ("doc_id", "row_id", "line_no")


def _words(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _can_repeat(line: Column) -> Column:
    return line.rlike(r"[\p{L}\p{N}]") | (F.size(_words(line)) >= MIN_MARKS)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


def _halves(words: Column) -> list[Column]:
    """Hashes of both halves of a line: two for partners of its length, two for shorter ones."""
    keys = []
    for shorter in (F.size(words), F.size(words) - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), shorter, F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit("last"), shorter, F.slice(words, F.size(words) - half + 1, half)))
    return keys


def _near_copies(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines that differ by one word from an earlier line, by their first place."""
    halves = distinct.where(F.col("n_words") >= MIN_NEAR_WORDS - 1).select(
        "hash", F.posexplode("halves").alias("side", "half")
    )
    full = F.col("side") < 2  # the line has the length that the hash stands for, not one word more
    shared = halves.groupBy("half").agg(F.count_if(full).alias("n_full"), F.count_if(~full).alias("n_longer"))
    shared = shared.where("n_full > 0 and n_full + n_longer > 1")
    partners = (
        halves.join(shared, "half")
        .groupBy("hash")
        .agg(
            F.bool_or(full & (F.col("n_full") > 1)).alias("same_length"),
            # The word too many stands after a common first half, or before a common last half.
            F.bool_or(F.col("side") == 2).alias("word_after"),
            F.bool_or(F.col("side") == 3).alias("word_before"),
        )
    )
    ways = ("same_length", "word_after", "word_before")
    wanted = (
        distinct.join(partners, "hash")
        .groupBy("row_id")
        .agg(
            F.collect_set("line_no").alias("wanted"),
            *[F.collect_set(F.when(F.col(way), F.col("line_no"))).alias(way) for way in ways],
        )
    )
    # The texts are dealt by row as in the last join of the job, so Spark shuffles them once.
    words = (
        texts.join(wanted, "row_id")
        .select("doc_id", "row_id", "wanted", *ways, F.explode(F.array(F.split("text", "\n"))).alias("lines"))
        .select("doc_id", "row_id", "wanted", *ways, F.posexplode("lines").alias("line_no", "text"))
        .where(F.array_contains("wanted", F.col("line_no")))
        # The ways to compare a line are kept in its key: every step below then reads the same columns,
        # and Spark runs what is above only once.
        .select(
            F.struct(*_FIRST, *[F.array_contains(way, F.col("line_no")).alias(way) for way in ways]).alias("line"),
            F.explode(F.array(_words(F.col("text")))).alias("words"),
        )
        .repartition("line")  # the steps below share this shuffle of a few lines
    )
    # Hashes of the words at their places, and one place further to the front.  XOR removes one in one step.
    size = F.size("words")
    hashed = words.select(
        "line",
        size.alias("n_words"),
        F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("placed"),
        F.transform("words", lambda w, i: F.xxhash64(w, i - 1)).alias("moved"),
    ).select("*", _xor(F.col("placed")).alias("all_placed"), _xor(F.col("moved")).alias("all_moved"))

    replaced = hashed.select(
        "line", F.posexplode(F.when(F.col("line.same_length"), F.col("placed"))).alias("at", "hash"), "all_placed", "n_words"
    ).select("line", "at", F.xxhash64("n_words", "at", F.col("all_placed").bitwiseXOR(F.col("hash"))).alias("variant"))

    # Without the word at one place, the words after it move up.  Going along the line, each place
    # changes the hash of the rest by one word, so a running XOR gives every variant.
    half = F.floor((F.col("n_words") - 1) / 2).cast("int")
    after, before = F.col("line.word_after"), F.col("line.word_before")
    start = F.when(before, 0).otherwise(half)
    stop = F.when(after, F.col("n_words")).otherwise(F.col("n_words") - half)
    steps = F.zip_with("placed", "moved", lambda p, m: F.struct(p.alias("placed"), p.bitwiseXOR(m).alias("step")))
    running = Window.partitionBy("line").orderBy("at")  # no more rows than the line has words
    removed = (
        hashed.where(after | before)
        .select("line", "n_words", "all_moved", start.alias("start"), stop.alias("stop"), steps.alias("steps"))
        .select(
            "line",
            "n_words",
            "start",
            _xor(F.transform(F.slice("steps", F.lit(1), F.col("start")), lambda s: s["step"])).bitwiseXOR(F.col("all_moved")).alias("base"),
            F.posexplode(F.slice("steps", F.col("start") + 1, F.col("stop") - F.col("start"))).alias("at", "word"),
        )
        .select(
            "line",
            (F.col("start") + F.col("at")).alias("at"),
            F.xxhash64(
                F.col("n_words") - 1,
                F.col("base").bitwiseXOR(F.bit_xor("word.step").over(running)).bitwiseXOR(F.col("word.placed")),
            ).alias("variant"),
        )
    )
    whole = hashed.select(F.col("line").alias("other"), F.xxhash64("n_words", "all_placed").alias("variant"))

    # Lines that share a variant at one place all differ there only: the earliest stands for all.
    earliest = replaced.groupBy("variant").agg(F.min("line").alias("other"), F.count("*").alias("n"))
    earliest = earliest.where("n > 1").select("variant", "other")
    pairs = replaced.join(earliest, "variant").where("other < line").select("line", "other", "at", F.lit(1).alias("skip"))
    pairs = pairs.union(removed.join(whole, "variant").select("line", "other", "at", F.lit(0).alias("skip"))).distinct()

    def rest(words: str, skip: Column) -> Column:
        return F.slice(words, F.col("at") + skip + 1, F.greatest(F.size(words) - F.col("at") - skip, F.lit(0)))

    ours = words.select("line", "words")
    theirs = words.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    same_start = F.slice("words", F.lit(1), F.col("at")) == F.slice("other_words", F.lit(1), F.col("at"))
    same_end = rest("words", F.lit(1)) == rest("other_words", F.col("skip"))
    enough = F.least(F.size("words"), F.size("other_words")) >= MIN_NEAR_WORDS - 1
    verified = pairs.join(ours, "line").join(theirs, "other").where(same_start & same_end & enough)
    return verified.select(F.greatest("line", "other").alias("line")).distinct().select(*[f"line.{c}" for c in _FIRST])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one; all columns are kept.

    Earlier means a smaller id, then a smaller line number.  A line that holds a word, or at
    least ``MIN_MARKS`` marks, goes if the same line, apart from white space, stands earlier.
    A line of ``MIN_NEAR_WORDS`` or more also goes if a line stands earlier that has one word
    more, one less or one other.  ``n_lines`` and ``n_removed`` count the lines of each text.

    NULL texts stay NULL and have no lines; an empty text has one empty line.  Rows that
    repeat both id and text are one document and stay alike.  NULL ids come first.  ``docs``
    has columns ``doc_id`` and ``text``; of others, ``n_lines`` and ``n_removed`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    own = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(names)]
    docs = docs.select(*names).toDF(*own)
    texts = docs.select("*", F.xxhash64("doc_id", "text").alias("row_id"))
    lines = texts.select("doc_id", "row_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    lines = lines.where(_can_repeat(F.col("text"))).select(*_FIRST, F.explode(F.array(_words(F.col("text")))).alias("words"))
    keys = lines.select(
        F.struct(*_FIRST).alias("line"),
        F.xxhash64("words").alias("hash"),
        F.size("words").alias("n_words"),
        *[key.alias(f"half_{i}") for i, key in enumerate(_halves(F.col("words")))],
    )
    halves = [f"half_{i}" for i in range(4)]
    # The hashes of the halves tell apart what one hash of all words may confuse.
    distinct = (
        keys.groupBy("hash", "n_words", *halves)
        .agg(F.min("line").alias("line"))
        .select("line.*", "hash", "n_words", F.array(*halves).alias("halves"))
    )
    distinct = materialize(docs.sparkSession, distinct, "distinct-lines")
    near = _near_copies(distinct, texts)
    kept = distinct.join(near, list(_FIRST), "left_anti").groupBy("row_id").agg(F.collect_set("line_no").alias("kept"))

    def stays(line: Column, number: Column) -> Column:
        return F.coalesce(F.array_contains("kept", number), F.lit(False)) | ~_can_repeat(line)

    joined = texts.join(kept, "row_id", "left")
    split = joined.select(*docs.columns, "kept", F.explode(F.array(F.split("text", "\n"))).alias("__all"))
    left = split.select(*docs.columns, "__all", F.explode(F.array(F.filter("__all", stays))).alias("__left"))
    text = F.array_join("__left", "\n").alias("text")  # NULL for a NULL text
    n_lines, n_left = (F.greatest(F.size(c), F.lit(0)) for c in ("__all", "__left"))
    columns = [text if c == "text" else F.col(c) for c in docs.columns]
    return left.select(*columns, n_lines, n_lines - n_left).toDF(*names, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
