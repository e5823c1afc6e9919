"""Exact word-level edit similarity using Spark's built-in Levenshtein distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_size,
    call_function,
    col,
    decode,
    expr,
    floor,
    get,
    greatest,
    lit,
    lpad,
    pmod,
    reverse,
    sequence,
    size,
    sqrt,
    transform,
    unhex,
    zip_with,
)

from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.operators.execution import evaluate_once

# The Unicode supplementary planes contain 2^20 consecutive code points with no surrogates.
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0x100000
# Longest run of inserted or deleted words the greedy alignment can skip. Affects performance, not results.
_LOOKAHEAD = 4


def allowed_edits(word_count: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance that satisfies ``min_similarity`` for ``word_count`` words."""
    # The epsilon prevents floating-point error from flooring 5 * (1 - 0.8) to zero.
    return floor(word_count * (1 - min_similarity) + 1e-9).cast("int")


def where_similar(
    pairs: DataFrame, left: Column, right: Column, min_similarity: float
) -> DataFrame:
    """Filter to pairs where 1 - (word edit distance) / (longer array's length) >= ``min_similarity``.

    Levenshtein distance takes quadratic time, so pairs that pass a linear-time upper bound are accepted
    without it. For the rest, the common prefix and suffix are trimmed and each remaining word is encoded
    as a single character.
    """
    df = evaluate_once(wrap_rows(pairs, a=left, b=right), a=col("a"), b=col("b"))
    max_edits = allowed_edits(greatest(size("a"), size("b")), min_similarity)
    mismatch_count = size(array_remove(_positional_matches(), True))
    passes_upper_bound = (mismatch_count <= max_edits) | (
        _greedy_edit_distance() <= max_edits
    )
    df = evaluate_once(df, allowed=max_edits, settled=passes_upper_bound)
    df = df.withColumns({side: expr(f"if(settled, array(), {side})") for side in "ab"})
    df = _with_vocabulary(_trim_prefix_and_reverse(_trim_prefix_and_reverse(df)))
    distance = call_function(
        "levenshtein", _spelled("a"), _spelled("b"), col("allowed")
    )
    passes_length_bound = greatest(size("a"), size("b")) <= col("allowed")
    return unwrap_rows(df.filter(passes_length_bound | (distance >= 0)))


def _greedy_edit_distance() -> Column:
    """Compute a linear-time upper bound on the edit distance from ``a`` to ``b`` by greedy alignment.

    Each word of ``a`` is matched, substituted or deleted in turn. On a mismatch, the alignment uses the
    shortest gap that is followed by two matching words.
    """

    def next_state_sql(advance: int, edits: int) -> str:
        return f"named_struct('at', walk.at + {advance}, 'edits', walk.edits + {edits})"

    def match_sql(a_offset: int, b_offset: int) -> str:
        return " AND ".join(
            f"get(a, i + {a_offset + n}) = get(b, walk.at + {b_offset + n})"
            for n in range(2)
        )

    cases = [("get(a, i) = get(b, walk.at)", next_state_sql(1, 0))]
    for gap in range(1, _LOOKAHEAD + 1):
        replaced = match_sql(gap, gap)
        inserted = match_sql(0, gap)
        deleted = match_sql(gap, 0)
        cases += [
            (replaced, next_state_sql(1, 1)),
            (inserted, next_state_sql(gap + 1, gap)),
            (deleted, next_state_sql(0, 1)),
        ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {next_state}" for condition, next_state in cases
    )
    return expr(f"""aggregate(
            slice(sequence(0, size(a)), 1, array_size(a)),
            named_struct('at', 0, 'edits', 0),
            (walk, i) -> CASE {when_clauses} ELSE {next_state_sql(1, 1)} END,
            walk -> walk.edits + greatest(size(b) - walk.at, 0)
        )""")


def _positional_matches() -> Column:
    return zip_with("a", "b", lambda a, b: a.eqNullSafe(b))


def _trim_prefix_and_reverse(df: DataFrame) -> DataFrame:
    first_mismatch = array_position(array_append(_positional_matches(), False), False)
    df = evaluate_once(df, start=first_mismatch.cast("int"))
    return evaluate_once(
        df, **{side: reverse(F.slice(side, "start", size(side))) for side in "ab"}
    )


def _with_vocabulary(df: DataFrame) -> DataFrame:
    """Add the distinct words of ``a``, split into hash buckets small enough for a linear search."""
    num_buckets = (1 + sqrt(array_size("a")) / 4).cast("int")
    df = evaluate_once(df, vocabulary=array_distinct("a"), lists=num_buckets)

    def build_bucket(bucket_id: Column) -> Column:
        return F.filter(
            "vocabulary", lambda word: _vocabulary_bucket(word) == bucket_id
        )

    return evaluate_once(
        df, vocabulary=transform(sequence(lit(0), col("lists") - 1), build_bucket)
    )


def _vocabulary_bucket(word: Column) -> Column:
    return pmod(F.hash(word), "lists")


def _spelled(side: str) -> Column:
    """Encode each word as one character by vocabulary index. Out-of-vocabulary words match nothing in ``a``."""

    def encode_word(word: Column) -> Column:
        bucket_id = _vocabulary_bucket(word)
        word_id = (
            array_position(get("vocabulary", bucket_id), word) * col("lists")
            + bucket_id
        )
        return lpad(F.hex(word_id % _SYMBOLS + _FIRST_SYMBOL), 8, "0")

    return decode(unhex(array_join(transform(side, encode_word), "")), "UTF-32")
