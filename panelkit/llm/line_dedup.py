"""Corpus-wide removal of exact and near-duplicate lines, using only native Spark expressions.

1. Normalize lines to lowercase words and drop exact duplicates, recording each line's first position.
2. Use each line's rarest word bigrams as signatures, taking enough that any two similar lines share one.
3. Bucket lines by signature, and add an edge between those with high edit similarity.
4. Keep the first occurrence in each connected component.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from panelkit.llm.components import connected_components, with_component_roots
from panelkit.llm.edit_distance import allowed_edits, where_similar
from panelkit.llm.line_prints import (
    fingerprint_lines,
    may_be_similar,
    generate_signatures,
    sketch_lines,
    with_common_pairs,
    word_log_frequencies,
)
from panelkit.llm.rows import digest, deduplicate_documents, document_key, unwrap_rows
from panelkit.llm.steps import choose_join_strategy, store, store_keys
from panelkit.operators.execution import evaluate_once, ensure_parallelism
from panelkit.operators.joins import lookup_join

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Java's regex engine matches an explicit character list faster than Unicode character classes.
_PLAIN_RUN = f"[ {''.join(filter(str.isalnum, map(chr, range(256))))}]*"
_WORDS_THEN_GAP = (
    f"({_PLAIN_RUN}(?:[{_WORD_CHARACTERS}]+{_PLAIN_RUN})*+)[^{_WORD_CHARACTERS}]*"
)

_FIRST_PROBES, _PROBE_GROWTH = 8, 16
_COUNTED_WORDS = 16
# These affect performance only, never the result: the largest bucket compared all-pairs, the approximate
# number of lines sampled for word frequencies, and the maximum sampling stride for bigram frequencies.
# The last is a rate rather than a count, so buckets missed by the sample do not grow with the corpus.
_SMALL_BUCKET = 128
_SAMPLED_LINES = 30_000
_PAIR_STRIDE = 16


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Two lines match if and only if 1 - (word-level edit distance) / (word count of the longer line) is at
    least ``min_similarity``, ignoring case and punctuation. Lower thresholds make more unrelated lines
    candidates, and below 0.5 every pair of lines is a candidate.

    The occurrence with the smallest ``doc_id`` (nulls last) and line number is kept verbatim. Lines are
    split on ``\\n``; those without a letter or digit are always kept. Null text stays null and has no
    lines, text that loses every line becomes empty, and long lines are never truncated. Rows with the same
    id and text are deduplicated, and empty input returns an empty DataFrame.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("The similarity must be from 0 to 1")
    texts = docs.select(document_key().alias("document"), "text")
    node = monotonically_increasing_id().alias("node")
    lines = store(_distinct_lines(texts).select("place", "line", node))
    components = _group_similar_lines(lines, min_similarity)
    component_nodes = components.union(components.select("root", "root").distinct())
    matched_positions = store_keys(
        lines.select("node", "place").join(component_nodes, "node")
    )
    first_positions = matched_positions.groupBy("root").agg(
        F.min("place").alias("place")
    )
    return _rebuild_documents(
        docs, _retained_line_numbers(lines, matched_positions, first_positions)
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalize each ``line`` to lowercase words separated by single spaces."""
    lines = evaluate_once(
        lines, line=trim(regexp_replace(lower("line"), _WORDS_THEN_GAP, "$1 "))
    )
    single_spaced = expr(
        "if(contains(line, '  '), regexp_replace(line, '  +', ' '), line)"
    )
    return evaluate_once(lines, line=single_spaced)


def _has_word(line: Column) -> Column:
    return line.rlike(f"[{_WORD_CHARACTERS}]")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each normalized ``line`` and its first position, ``place``. Duplicates are combined map-side."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = _normalize_lines(lines).filter("line != ''")
    key = digest("line")
    return lines.groupBy(key["high"].alias("high"), key["low"].alias("low")).agg(
        F.min(struct("document", "number")).alias("place"), first("line").alias("line")
    )


def _group_similar_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Find connected components of similar lines, re-storing only those in candidate pairs or large buckets."""
    members = _bucket_members(lines, min_similarity)
    lines = lines.select("node", "line")
    small_buckets = members.filter("NOT crowded")
    large_buckets = members.filter("crowded")
    small_buckets = _with_previous_bucket(
        small_buckets.join(sketch_lines(lines).hint("merge"), "node")
    )
    pairs = store_keys(_small_bucket_pairs(small_buckets, min_similarity))
    lines = store(
        _lookup_lines(_pair_endpoints(pairs).union(large_buckets.select("node")), lines)
    )
    components = connected_components(
        _find_spanning_edges(pairs, lines, min_similarity)
    )
    # Lines in large buckets have enough candidates to justify the cost of the more precise fingerprint.
    large_buckets = _with_previous_bucket(
        large_buckets.join(
            fingerprint_lines(_lookup_lines(large_buckets, lines)).hint("merge"), "node"
        )
    )
    return _link_large_buckets(
        store_keys(large_buckets), lines, components, min_similarity
    )


def _lookup_lines(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    return lookup_join(
        lines, store_keys(nodes.select("node").distinct()), ["node"], "inner"
    )


def _pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "other")).alias("node"))


def _with_previous_bucket(members: DataFrame) -> DataFrame:
    """Add each line's ``previous`` bucket, used to skip pairs already covered by that bucket."""
    previous = lag("bucket").over(Window.partitionBy("node").orderBy("bucket"))
    return members.select("node", "bucket", "fingerprint", previous.alias("previous"))


def _shares_previous_bucket(left: str, right: str) -> Column:
    return (col(left) == col(right)).eqNullSafe(True)


def _sample_lines(lines: DataFrame, stride: int) -> DataFrame:
    return lines.filter(xxhash64("node") % stride == 0)


def _build_pair_ordering(
    lines: DataFrame, stride: int, min_similarity: float
) -> DataFrame:
    """Estimate word frequencies from 1 in ``stride`` lines, and correct for frequent bigrams of rare words."""
    sample = store(_sample_lines(lines, stride).select("line"))
    bigram_stride = min(stride, _PAIR_STRIDE)
    log_frequencies = store(word_log_frequencies(sample))
    n_words = sample.agg(F.sum(F.size(split("line", " ")))).first()[0] or 1
    bucket_sizes = (
        generate_signatures(
            _sample_lines(lines, bigram_stride), log_frequencies, min_similarity
        )
        .groupBy("bucket")
        .count()
    )
    return store(
        with_common_pairs(
            log_frequencies, bucket_sizes, n_words, n_words * stride // bigram_stride
        )
    )


def _bucket_members(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``, flagging large buckets as ``crowded``.

    A bucket counts as shared only between lines close enough in length to be similar.
    Hot buckets found in a sample need no exact count, so their keys are salted to avoid skew.
    """
    stride = 1 + lines.count() // _SAMPLED_LINES
    ordering = _build_pair_ordering(lines, stride, min_similarity)
    bucket_sizes = (
        generate_signatures(_sample_lines(lines, stride), ordering, min_similarity)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = store_keys(bucket_sizes.filter(col("count") > _SMALL_BUCKET))
    members = lookup_join(
        generate_signatures(lines, ordering, min_similarity),
        hot_buckets,
        ["bucket"],
        "left",
    )
    is_hot = isnotnull("count")
    key = when(is_hot, xxhash64("node", "bucket")).otherwise(col("bucket")).alias("key")
    members = members.select(
        "node", "size", key, when(is_hot, col("bucket")).alias("hot")
    )

    # Most lines are in singleton buckets. Sorting on a single numeric key is the cheapest way to drop them.
    is_hot = isnotnull("hot")
    key_window = Window.partitionBy("key")
    members = members.withColumn("count", count("*").over(key_window)).filter(
        is_hot | (col("count") > 1)
    )

    size = col("size")
    size_window = key_window.orderBy("size")
    adjacent_sizes = (lag(size).over(size_window), size), (
        size,
        lead(size).over(size_window),
    )
    near_previous, near_next = (
        longer - shorter <= allowed_edits(longer, min_similarity)
        for shorter, longer in adjacent_sizes
    )
    flags = {
        "shared": is_hot | near_previous | near_next,
        "crowded": is_hot | (col("count") > _SMALL_BUCKET),
    }
    bucket = coalesce("hot", "key").alias("bucket")
    return store(
        members.withColumns(flags).filter("shared").select("node", bucket, "crowded")
    )


def _small_bucket_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return the (``node``, ``other``) pairs that share a small bucket and pass the fingerprint filter."""
    member_list = collect_list(struct("node", "previous", "fingerprint")).alias("mates")
    buckets = members.repartition("bucket").groupBy("bucket").agg(member_list)
    pairs = buckets.withColumn("a", explode("mates")).select(
        "a", explode("mates").alias("b")
    )
    may_match = may_be_similar(
        col("a.fingerprint"), col("b.fingerprint"), min_similarity
    )
    pairs = pairs.filter(
        (col("a.node") > col("b.node"))
        & ~_shares_previous_bucket("a.previous", "b.previous")
        & may_match
    )
    return pairs.selectExpr("a.node AS node", "b.node AS other").distinct()


def _find_spanning_edges(
    pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a subset of the similar pairs that yields the same connected components.

    Each line is first compared once with its lowest-id candidate. Pairs matching the same one are skipped.
    """
    min_candidates = store_keys(
        pairs.groupBy("node").agg(F.min("other").alias("other"))
    )
    edges = store_keys(_similar(min_candidates, lines, min_similarity))
    join = choose_join_strategy(edges)
    for endpoint in ("node", "other"):
        pairs = join(
            pairs, edges.toDF(endpoint, f"{endpoint}_match"), [endpoint], "left"
        )
    node_match = col("node_match")
    is_connected = (
        (node_match == col("other")) | (node_match == col("other_match"))
    ).eqNullSafe(True)
    unconnected_pairs = pairs.filter(~is_connected).select("node", "other")
    unchecked_pairs = store_keys(
        unconnected_pairs.join(min_candidates.hint("merge"), ["node", "other"], "anti")
    )
    return (
        edges
        if unchecked_pairs.isEmpty()
        else edges.union(_similar(unchecked_pairs, lines, min_similarity))
    )


def _similar(pairs: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Filter candidate pairs by edit similarity. Only lines that appear in a pair are shuffled."""
    candidate_lines = store(_lookup_lines(_pair_endpoints(pairs), lines))
    pairs = ensure_parallelism(pairs)
    join = choose_join_strategy(candidate_lines)
    for endpoint in ("node", "other"):
        pairs = join(
            pairs,
            candidate_lines.toDF(endpoint, f"{endpoint}_line"),
            [endpoint],
            "left",
        )
    pairs = evaluate_once(
        pairs, left=split("node_line", " "), right=split("other_line", " ")
    )
    # Each occurrence of a word missing from the other line costs an edit. This prunes long, repetitive lines
    # that fingerprints cannot. Counting repeats of only the first few missing words keeps the time linear.
    pairs = evaluate_once(pairs, lacking=array_except("left", "right"))
    pairs = evaluate_once(pairs, counted=F.slice("lacking", 1, _COUNTED_WORDS))
    n_repeats = F.size(
        F.filter("left", lambda word: array_contains("counted", word))
    ) - F.size("counted")
    max_edits = allowed_edits(greatest(F.size("left"), F.size("right")), min_similarity)
    pairs = pairs.filter(F.size("lacking") + n_repeats <= max_edits)
    return where_similar(pairs, col("left"), col("right"), min_similarity).select(
        "node", "other"
    )


def _link_large_buckets(
    members: DataFrame, lines: DataFrame, components: DataFrame, min_similarity: float
) -> DataFrame:
    """Extend ``components`` as an all-pairs comparison per bucket would, without generating all pairs.

    Each iteration samples a few probes per bucket, compares them with members of other components, and
    removes them from the bucket. A bucket is resolved once its members share a component, which takes one
    or two iterations for near-duplicates. The probe count grows each iteration to guarantee termination.
    """
    members = with_component_roots(members, "node", components)
    n_probes = _FIRST_PROBES
    while not (unresolved := store_keys(_unresolved_buckets(members))).isEmpty():
        # Sample by node hash, so lines that share many buckets are compared with the same few probes.
        is_sampled = (
            F.abs(xxhash64("node", lit(n_probes)) / 2.0**63) * col("outsiders")
            < n_probes
        )
        is_probe = ((col("root") != col("largest")) & is_sampled).alias("is_probe")
        remaining = lookup_join(members, unresolved, ["bucket"], "inner")
        members = store_keys(remaining.select(*members.columns, is_probe))
        if not (
            pairs := store_keys(_probe_candidates(members, min_similarity).distinct())
        ).isEmpty():
            components = connected_components(
                _similar(pairs, lines, min_similarity).union(components)
            )
        members = with_component_roots(
            members.filter(~col("is_probe")).drop("is_probe", "root"),
            "node",
            components,
        )
        n_probes *= _PROBE_GROWTH
    return components


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets, with the ``largest`` component and the count of ``outsiders`` not in it."""
    component_sizes = members.groupBy("bucket", "root").count()
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    n_outside_largest = (F.sum("count") - F.max("count")).alias("outsiders")
    return (
        component_sizes.groupBy("bucket")
        .agg(largest_root, n_outside_largest)
        .filter("outsiders > 0")
    )


def _probe_candidates(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each probe with possible matches in other components. Two probes pair in one direction only."""
    probe = struct("node", "root", "previous", "fingerprint").alias("probe")
    may_match = may_be_similar(
        col("fingerprint"), col("probe.fingerprint"), min_similarity
    )
    probes = members.filter("is_probe").select("bucket", probe)
    pairs = lookup_join(ensure_parallelism(members), probes, ["bucket"], "inner")
    is_canonical_order = ~col("is_probe") | (col("node") > col("probe.node"))
    needs_comparison = is_canonical_order & (col("root") != col("probe.root"))
    pairs = pairs.filter(
        needs_comparison
        & ~_shares_previous_bucket("previous", "probe.previous")
        & may_match
    )
    endpoints = greatest("node", "probe.node").alias("node"), least(
        "node", "probe.node"
    ).alias("other")
    return pairs.select(*endpoints)


def _retained_line_numbers(
    lines: DataFrame, matched_positions: DataFrame, first_positions: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` to keep per document: unmatched lines and the first of each component."""
    positions = reduce(
        DataFrame.union,
        [df.select("place.*") for df in (lines, matched_positions, first_positions)],
    )
    # A position appears exactly twice only if it was matched but is not the first in its component.
    position_counts = (
        positions.repartition("document").groupBy("document", "number").count()
    )
    return (
        position_counts.filter("count != 2")
        .groupBy("document")
        .agg(collect_list("number").alias("numbers"))
    )


def _rebuild_documents(docs: DataFrame, retained_numbers: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines and lines without words. Texts are shuffled only once."""
    joined = deduplicate_documents(docs).join(
        retained_numbers.hint("merge"), "document", "left"
    )
    joined = evaluate_once(joined, lines=split("row.text", "\n"))

    def get_line(number: Column) -> Column:
        return get("lines", number)

    numbers = coalesce("numbers", array())
    other_numbers = array_except(sequence(lit(0), array_size("lines") - 1), numbers)
    output_numbers = sort_array(
        concat(
            numbers,
            F.filter(other_numbers, lambda number: ~_has_word(get_line(number))),
        )
    )
    return unwrap_rows(
        joined.withColumn("kept", output_numbers),
        text=array_join(transform("kept", get_line), "\n"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed=coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
            "long"
        ),
    )
