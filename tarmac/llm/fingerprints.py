"""Document fingerprints from terms of medium rarity (I-Match).

A fingerprint ignores terms that most documents share and terms that hardly any other has.
The remaining lexicon is dealt at random into subsets, and each subset gives one hash of the
distinct terms that a text has from it.  An edit changes the hashes of the subsets it touches
and leaves the others, so the share of equal hashes tells how alike two texts are.  All work
is done by DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of all documents between which a term's document frequency must lie: inverse document
#: frequencies of about 2 to 7.
MIN_SHARE, MAX_SHARE = 0.001, 0.135
#: Random parts that the whole lexicon is dealt into.  Small parts are rarely touched by an edit.
SUBSETS = 256
#: An element of a fingerprint holds its subset in the upper bits and the subset's hash below.
_HASH_BITS = 56


def _terms(text: Column) -> Column:
    """Distinct words in lower case, sorted."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.sort_array(F.array_distinct(F.array_remove(words, "")))


def fit_lexicon(
    docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE, text_column: str = "text"
) -> DataFrame:
    """Terms of medium document frequency: ``term`` (its hash) and ``subset``.

    Frequencies are counted over all documents.  The lexicon has a bounded size whatever the
    number of documents: a document of ``d`` distinct terms adds ``d`` to the sum of all
    frequencies, so there are at most ``average d / min_share`` terms.
    """
    total = docs.count()
    terms = docs.select(F.explode(_terms(F.col(text_column))).alias("term"))
    counts = terms.select(F.xxhash64("term").alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2.0, min_share * total), max_share * total))
    return band.select("term", F.pmod(F.xxhash64("term"), F.lit(SUBSETS)).cast("int").alias("subset"))


def fingerprint(texts: DataFrame, lexicon: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """Fingerprints of texts: the ``keys``, which tell the rows apart, and ``fingerprint``.

    The first element hashes all terms of a text.  Each other one belongs to a subset of the
    lexicon and hashes the terms that the text has from it; subsets without any are left out.
    Equal texts have equal fingerprints, and so have texts with the same set of terms.  NULL
    counts as empty.  Rows with equal keys and equal texts become one; NULL keys are values
    like any other.  Texts that are already partitioned by some of the keys are not shuffled.
    """
    sets = texts.select(*keys, F.explode(F.array(_terms(F.col(text_column)))).alias("terms"))
    # Hashed in a step of its own: beside explode() the whole set would be hashed once a term.
    hashed = sets.select(*keys, F.xxhash64("terms").alias("all_terms"), "terms")
    # The empty term keeps texts without a term of the lexicon.
    exploded = hashed.select(*keys, "all_terms", F.explode(F.array_append("terms", F.lit(""))).alias("term"))
    terms = exploded.withColumn("term", F.xxhash64("term"))
    marker = texts.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"), F.lit(-1).alias("subset"))
    # The lexicon is bounded, see fit_lexicon.
    known = terms.join(F.broadcast(lexicon.union(marker)), "term")
    # XOR gives a set of distinct terms one hash in any order, as hashing the sorted terms does.
    hashes = known.groupBy(*keys, "all_terms", "subset").agg(F.bit_xor("term").alias("hash"))
    low = F.col("hash").bitwiseAND((1 << _HASH_BITS) - 1)
    part = F.when(F.col("subset") >= 0, F.shiftleft(F.col("subset").cast("bigint"), _HASH_BITS).bitwiseOR(low))
    whole = hashes.groupBy(*keys, "all_terms").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select(*keys, F.concat(F.array("all_terms"), "parts").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, else the share of equal hashes.

    Subsets from which neither text has a term do not count.
    """
    parts = [F.slice(x, F.lit(2), F.size(x)) for x in (a, b)]
    subsets = [F.transform(p, lambda h: F.shiftrightunsigned(h, _HASH_BITS)) for p in parts]
    used = F.size(F.array_union(*subsets))
    equal = F.size(F.array_intersect(*parts))
    return F.when(a == b, 1.0).otherwise(F.coalesce(equal / F.nullif(used, F.lit(0)), F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), "-")
