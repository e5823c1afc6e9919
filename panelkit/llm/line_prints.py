"""Line signatures and fingerprints with no false negatives, using only native Spark expressions.

Signatures use prefix filtering. A line of n words, padded at both ends, has n + 1 bigrams, and an edit
changes at most two. Under a global bigram ordering, only changed bigrams precede the first one that two
similar lines share, so by the pigeonhole principle it is among the first 2 * edits + 1 of both: their
signatures. Any ordering finds all similar lines, but putting rare bigrams first reduces false positives.
Bigram frequency is estimated from word frequencies, unless a sample shows it is higher, as in stock phrases.

A fingerprint is a bitmap in which each word occurrence sets one bit, resolving collisions by linear probing.
The result is independent of word order, and an edit sets at most one bit and clears at most one. Comparing
two fingerprints therefore gives a lower bound on the edit distance between their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from panelkit.llm.edit_distance import allowed_edits
from panelkit.operators.execution import evaluate_once

# Each 64-bit part reserves two bits for the carry from an addition.
_PARTS, _PART_BITS = range(8), 62
_HASH_SLOTS = 1 << 17
# A word's key packs its log frequency (level) above its hash bits. Summing two keys with nearly equal weights
# gives a sort key that orders bigrams by log frequency, and whose low bits are a hash of the bigram.
_MAX_LEVEL = 63
_HASH_BITS = 48
_WEIGHTS = (31, 33)
_HASH_MASK = 2**_HASH_BITS - 1


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each ``line`` of space-separated words.

    The struct holds the word count, the number of words that found no free bit, and a 496-bit bitmap.
    """

    def build_bitmap(part: int) -> Column:
        # Linear probing: the carry propagates to the first free bit.
        updated_bits = (
            f"(bits | (bits + shiftleft(1L, bit >> 3))) & {2**_PART_BITS - 1}L"
        )
        return expr(
            f"aggregate(word_bits, 0L, (bits, bit) -> if((bit & 7) = {part}, {updated_bits}, bits))"
        )

    word_bits = transform(
        split("line", " "), lambda word: pmod(F.hash(word), _PART_BITS * len(_PARTS))
    )
    parts = {f"part{part}": build_bitmap(part) for part in _PARTS}
    bitmaps = evaluate_once(evaluate_once(lines, word_bits=word_bits), **parts)
    return bitmaps.withColumn("fingerprint", _fingerprint(size("word_bits"))).drop(
        "word_bits", *parts
    )


def sketch_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``node`` with a coarser ``fingerprint`` that does not probe on hash collisions.

    This needs only aggregates, which Spark compiles, rather than higher-order functions, which it interprets.
    """
    bit = F.hash("word").bitwiseAND(64 * len(_PARTS) - 1).alias("bit")
    word_bits = lines.select(
        "node", explode_outer(split("line", " ")).alias("word")
    ).select("node", bit)
    parts = [
        expr(f"bit_or(if((bit & 7) = {n}, shiftleft(1L, bit >> 3), 0L)) AS part{n}")
        for n in _PARTS
    ]
    bitmaps = word_bits.groupBy("node").agg(
        count("*").cast("int").alias("size"), *parts
    )
    return bitmaps.select("node", _fingerprint(col("size")).alias("fingerprint"))


def _fingerprint(n_words: Column) -> Column:
    parts = [f"part{part}" for part in _PARTS]
    return struct(
        n_words.alias("size"),
        (n_words - sum(map(bit_count, parts))).alias("unplaced"),
        *parts,
    )


def may_be_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return a predicate that is false only if the fingerprints prove the edit distance is too large."""
    max_size = greatest(left["size"], right["size"])
    min_overlap = max_size - allowed_edits(max_size, min_similarity)
    shared_bits = sum(
        bit_count(left[f"part{n}"].bitwiseAND(right[f"part{n}"])) for n in _PARTS
    )
    min_size, min_unplaced = (
        least(left[name], right[name]) for name in ("size", "unplaced")
    )
    return (min_size >= min_overlap) & (shared_bits + min_unplaced >= min_overlap)


def word_log_frequencies(lines: DataFrame) -> DataFrame:
    """Return one row with a fixed-size array, ``levels``, of log word frequencies indexed by hash slot."""
    word_slots = lines.select(explode(_padded_words()).alias("word")).select(
        _hash_slot(xxhash64("word"))
    )
    counts = (
        lines.sparkSession.range(_HASH_SLOTS).union(word_slots).groupBy("id").count()
    )
    log_frequency = shiftleft(
        least(floor(2 * log2("count")), lit(_MAX_LEVEL)), _HASH_BITS
    ).alias("level")
    return counts.agg(
        sort_array(collect_list(struct("id", log_frequency)))["level"].alias("levels")
    )


def with_common_pairs(
    log_frequencies: DataFrame,
    bucket_sizes: DataFrame,
    word_sample_size: int,
    bigram_sample_size: int,
) -> DataFrame:
    """Add two fixed-size arrays: each slot's most ``common`` bigram and its ``observed`` frequency sort key.

    ``bucket_sizes`` holds the ``count`` of each ``bucket`` in a sample of ``bigram_sample_size`` words, and
    ``log_frequencies`` comes from a sample of ``word_sample_size`` words.
    """
    # The log frequency that two independent words would each need to co-occur this often.
    log_frequency = log2(col("count") * (word_sample_size**2 / bigram_sample_size) + 1)
    bigram_hash = col("bucket").bitwiseAND(_HASH_MASK)
    sort_key = shiftleft(floor(log_frequency * sum(_WEIGHTS)), _HASH_BITS).bitwiseOR(
        bigram_hash
    )
    entry = struct(
        "count",
        col("bucket").alias("common"),
        greatest("bucket", sort_key).alias("observed"),
    )
    common_bigrams = bucket_sizes.filter("count > 1").groupBy(
        _hash_slot(col("bucket")).cast("long").alias("id")
    )
    common_bigrams = common_bigrams.agg(F.max(entry).alias("entry")).select(
        "id", "entry.common", "entry.observed"
    )
    slots = (
        bucket_sizes.sparkSession.range(_HASH_SLOTS)
        .join(broadcast(common_bigrams), "id", "left")
        .fillna(0)
    )
    lookup_table = slots.agg(
        sort_array(collect_list(struct("id", "common", "observed"))).alias("slots")
    )
    return lookup_table.select("slots.common", "slots.observed").withColumn(
        "levels", log_frequencies.scalar()
    )


def generate_signatures(
    lines: DataFrame, ordering: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one (``node``, ``size``, ``bucket``) row per line signature. Similar lines share a bucket.

    ``ordering`` comes from :func:`word_log_frequencies` or :func:`with_common_pairs`.
    """
    if min_similarity < 0.5:
        # The allowed edits can change every bigram, so all lines must go in the same bucket.
        return lines.selectExpr(
            "node", "size(split(line, ' ')) AS size", "0L AS bucket"
        )

    # Spark interprets these three functions for every word, so keep their operations to a minimum.
    def encode_word(word: Column) -> Column:
        word_hash = xxhash64(word)
        return get("levels", _hash_slot(word_hash)).bitwiseOR(
            shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )

    def encode_bigram(first: Column, second: Column) -> Column:
        return first * _WEIGHTS[0] + second * _WEIGHTS[1]

    def apply_observed_frequency(sort_key: Column) -> Column:
        # Reference each lookup table only once, or Spark would copy it into every row.
        slot = _hash_slot(sort_key)
        is_common = get("common", slot) == sort_key
        return call_function(
            "if",
            is_common,
            _as_non_nullable(get("observed", slot)),
            _as_non_nullable(sort_key),
        )

    n_words = size("words") - 2
    encoded_lines = lines.withColumn("levels", ordering.select("levels").scalar())
    encoded_lines = encoded_lines.select(
        "node", transform(_padded_words(), encode_word).alias("words")
    )
    eligible_lines = evaluate_once(encoded_lines, words=col("words")).filter(
        allowed_edits(n_words + 1, min_similarity) > 0
    )
    bigrams = zip_with(
        F.slice("words", 1, n_words + 1),
        F.slice("words", 2, n_words + 1),
        encode_bigram,
    )
    if "common" in ordering.columns:
        lookup_tables = {
            name: ordering.select(name).scalar() for name in ("common", "observed")
        }
        eligible_lines = eligible_lines.withColumns(lookup_tables)
        bigrams = transform(bigrams, apply_observed_frequency)
    # A longer match allows more edits, but each extra word is an insertion and changes only one bigram.
    prefix = F.slice(
        sort_array(bigrams), 1, allowed_edits(2 * n_words, min_similarity) + 1
    )
    signatures = eligible_lines.select(
        "node", n_words.alias("size"), array_distinct(prefix).alias("rarest")
    )
    return signatures.select("node", "size", explode_outer("rarest").alias("bucket"))


def _padded_words() -> Column:
    """Split ``line`` into words, with an empty string as a boundary marker at each end."""
    return split(concat(lit(" "), "line", lit(" ")), " ")


def _hash_slot(key: Column) -> Column:
    return key.bitwiseAND(_HASH_SLOTS - 1).cast("int")


def _as_non_nullable(column: Column) -> Column:
    """Make a numeric column non-nullable so that Spark sorts arrays of its values without boxing."""
    return coalesce(column, lit(0))
