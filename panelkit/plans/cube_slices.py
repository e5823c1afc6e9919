"""Slice, validate and label the cells of statistical cubes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    reverse,
    split,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from panelkit.concurrency import run_concurrently
from panelkit.functions.parsing import to_number
from panelkit.operators.execution import evaluate_once, ensure_parallelism
from panelkit.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salt_hot_keys,
)
from panelkit.plans.cube_catalog import (
    DEFAULT_RULES,
    SliceRules,
    cube_status,
    get_region_array,
    read_catalog,
    filter_readable_cubes,
)
from panelkit.plans.cube_lookup import (
    CUBE_KEY,
    has_expected_length,
    is_valid,
    locate_cells,
)
from panelkit.sources.scratch import materialize
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

_ANCHOR_KEY = ["cube_id", "anchor", "code"]
_CELL_CLASSES = ("no_metadata", "wrong_length", "unknown_code", "valid")


def _parse_value() -> Column:
    return to_number("obs_value").alias("value")


def build_default_selections(
    catalog: DataFrame, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each cube's default ``selected`` codes per dimension, or null if the cube cannot be sliced.

    Selects all contents members, periods from the start year onward, the preferred regions, and
    only the total member of every other dimension.
    """

    def select_codes(dimension: Column) -> Column:
        dim_id = dimension["dim_ids"]
        codes = dimension["codes"]
        labels = dimension["labels"]
        is_time = array_contains("time_dims", dim_id)
        is_region = dim_id == col("region_dim")
        periods = rules.periods(codes)
        regions = rules.regions(codes, labels)["code"]
        return (
            when(is_time & is_region, array_intersect(regions, periods))
            .when(is_time, periods)
            .when(is_region, regions)
            .when(dim_id == col("contents_dim"), codes)
            .otherwise(array(codes[rules.total(codes, labels)["pos"]]))
        )

    is_sliceable = col("status") == "ok"
    selected_codes = when(
        is_sliceable, transform(arrays_zip("dim_ids", "codes", "labels"), select_codes)
    )
    warning = when(~is_sliceable, concat(lit("not sliced: "), "status")).when(
        array_size(get_region_array("codes")) > rules.max_regions,
        f"regions cut to {rules.max_regions}",
    )
    return catalog.withColumn("status", cube_status()).select(
        "cube_id",
        "status",
        "dim_ids",
        selected_codes.alias("selected"),
        warning.alias("warning"),
    )


def apply_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter to cells whose codes all appear in their cube's materialized ``selected`` codes."""
    lookup = selections.filter("selected IS NOT NULL").selectExpr(
        "cube_id", "selected AS codes"
    )
    return (
        locate_cells(cells, lookup, "inner")
        .filter(is_valid())
        .select("cube_id", "member_codes", _parse_value())
    )


def _build_selection_rule(selection: Column, backwards: Column) -> Column:
    """Parse a selection into a rule that keeps the ``last`` N members, restricted to ``listed`` if not null."""
    size = array_size(backwards)
    is_range = selection.startswith("from(") & selection.endswith(")")
    start_code = substr(
        selection, lit(len("from(") + 1), length(selection) - len("from()")
    )
    start_pos = greatest(
        when(is_range, array_position(reverse(backwards), start_code)), lit(1)
    )
    listed_codes = when(
        ~is_range & (selection != "*"),
        array_intersect(backwards, split(selection, ",")),
    )
    return struct(
        (size + 1 - start_pos).cast("int").alias("last"), listed_codes.alias("listed")
    )


def _resolve_requests(requests: DataFrame, cubes: DataFrame) -> DataFrame:
    """Resolve each request to its most selective dimension (``anchor``), its codes and the remaining ``rules``."""
    rules, anchor = col("rules"), col("anchor")

    def get_last_selection(dim_id: Column) -> Column:
        entries = F.filter("selections", lambda entry: entry["dim_id"] == dim_id)
        return coalesce(try_element_at(entries, lit(-1))["selection"], lit("*"))

    def estimate_selectivity(codes: Column, dim_pos: Column) -> Column:
        selected_count = coalesce(
            array_size(rules[dim_pos]["listed"]), rules[dim_pos]["last"]
        )
        selectivity = try_divide(selected_count, array_size(codes))
        return struct(
            selectivity.alias("share"),
            selected_count.alias("size"),
            dim_pos.alias("place"),
        )

    requests_with_rules = evaluate_once(
        lookup_join(requests, cubes, CUBE_KEY, "inner"),
        rules=zip_with(
            transform("dim_ids", get_last_selection), "codes", _build_selection_rule
        ),
    )
    most_selective_dim = zeroifnull(
        array_min(transform("codes", estimate_selectivity))["place"]
    )
    anchor_rule = get(rules, anchor)
    anchor_codes = coalesce(
        anchor_rule["listed"], F.slice(get("codes", anchor), 1, anchor_rule["last"])
    )
    return evaluate_once(requests_with_rules, anchor=most_selective_dim).select(
        "request_id",
        "cube_id",
        "anchor",
        # A cube without dimensions has no code to join on, so both sides use an empty string as a placeholder.
        coalesce(array_distinct(anchor_codes), lit([""])).alias("anchor_codes"),
        transform(rules, lambda rule, dim_pos: when(dim_pos != anchor, rule)).alias(
            "rules"
        ),
    )


def _anchor_cells(
    cells: DataFrame, cubes: DataFrame, resolved_requests: DataFrame
) -> DataFrame:
    """Explode each valid cell to one row per anchor dimension of its cube's requests, with that dimension's code."""
    anchors = resolved_requests.groupBy("cube_id").agg(
        collect_set("anchor").alias("anchors")
    )
    valid_cells = locate_cells(cells, cubes.join(anchors, "cube_id"), "inner").filter(
        is_valid()
    )
    return (
        valid_cells.select(
            "cube_id", "member_codes", "positions", _parse_value(), "anchors"
        )
        .withColumn("anchor", explode("anchors"))
        .withColumn("code", coalesce(get("member_codes", col("anchor")), lit("")))
        .drop("anchors")
    )


def get_requested_slices(
    cells: DataFrame, requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the cells selected by each request.

    To avoid a per-cube cross join, each request is joined to cells on the codes of its most
    selective dimension, and the other dimensions are applied as a post-join filter. If the
    requests are too large to broadcast, hot cube keys are salted on both sides of the join.
    """
    # Reversing the codes turns a "from(code)" selection into an upper bound on a code's first position.
    reversed_codes = transform("codes", reverse).alias("codes")
    cubes = materialize(
        filter_readable_cubes(catalog).select("cube_id", "dim_ids", reversed_codes)
    )
    resolved = materialize(_resolve_requests(requests, cubes))
    request_df = resolved.withColumn("code", explode("anchor_codes")).drop(
        "anchor_codes"
    )
    cell_df = _anchor_cells(cells, cubes, resolved)
    if fits_broadcast(request_df):
        candidates = cell_df.join(broadcast(request_df), _ANCHOR_KEY)
    else:
        cell_df, request_df = salt_hot_keys(
            cell_df, request_df, find_hot_keys(cells, CUBE_KEY), "cell_share"
        )
        request_df, cell_df = salt_hot_keys(
            request_df, cell_df, find_hot_keys(resolved, CUBE_KEY), "request_share"
        )
        candidates = cell_df.join(
            request_df.hint("merge"), [*_ANCHOR_KEY, "cell_share", "request_share"]
        )

    def violates_rule(rule: Column, dim_pos: Column) -> Column:
        is_listed = array_contains(rule["listed"], get("member_codes", dim_pos))
        return (get("positions", dim_pos) > rule["last"]) | ~is_listed

    is_excluded = array_contains(transform("rules", violates_rule), True).eqNullSafe(
        True
    )
    return candidates.filter(~is_excluded).select(
        "request_id", "cube_id", "member_codes", "value"
    )


def check_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each cube's cells by validation status, plus duplicates and missing values among valid cells."""
    cell_status = (
        when(isnull("dimension_count"), "no_metadata")
        .when(~has_expected_length(), "wrong_length")
        .when(~is_valid(), "unknown_code")
        .otherwise("valid")
    )
    distinct_cells = (
        locate_cells(
            cells,
            materialize(filter_readable_cubes(catalog).select("cube_id", "codes")),
            "left",
        )
        .groupBy("cube_id", "member_codes", cell_status.alias("kind"))
        .agg(
            count("*").alias("copies"),
            count_if(to_number("obs_value").isNull()).alias("missing"),
        )
    )
    row_count = col("copies")

    def sum_for_status(column: Column, status: str) -> Column:
        return F.sum(when(col("kind") == status, column).otherwise(0))

    return distinct_cells.groupBy("cube_id").agg(
        F.sum(row_count).alias("cells"),
        *[sum_for_status(row_count, status).alias(status) for status in _CELL_CLASSES],
        sum_for_status(row_count - 1, "valid").alias("duplicate_cells"),
        sum_for_status(col("missing"), "valid").alias("missing_values"),
    )


def with_labels(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every cell with a label for each code, or null where the catalog has no label."""
    cubes = materialize(
        filter_readable_cubes(catalog).select("cube_id", "codes", "labels")
    )
    return locate_cells(cells, cubes, "left").select(
        "cube_id", "member_codes", "member_labels", _parse_value()
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "cube_cells"))


def slice_cubes_default(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SliceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the default slice of every cube, along with its selection and any warnings."""
    workspace = Workspace(spark, output_dir)
    tables = workspace.tables
    selections = tables.write(
        "cube_selections",
        build_default_selections(read_catalog(spark, data_dir), rules),
    )
    warnings = selections.filter("warning IS NOT NULL").select(
        "cube_id", "status", "warning"
    )
    slices, _ = run_concurrently(
        spark,
        lambda: tables.write(
            "cube_slices", apply_selections(_read_cells(spark, data_dir), selections)
        ),
        lambda: workspace.reports.report("cubes_not_sliced_in_full", warnings),
    )
    return slices


def slice_cubes_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all user slice requests in a single batch."""
    requests = ensure_parallelism(read_table(spark, data_dir, "cube_requests"))
    return get_requested_slices(
        _read_cells(spark, data_dir), requests, read_catalog(spark, data_dir)
    )


def cube_cell_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cube's cells against its metadata."""
    return check_cells(_read_cells(spark, data_dir), read_catalog(spark, data_dir))


def label_cube_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cube cells with human-readable labels for their member codes."""
    return with_labels(_read_cells(spark, data_dir), read_catalog(spark, data_dir))
