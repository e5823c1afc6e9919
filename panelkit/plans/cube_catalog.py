"""Catalog of statistical cubes: dimensions, members, roles and default selections.

Each cube's JSON-stat document is read as one row and parsed once. Codes and labels are stored as
array columns on that row, so selecting members does not require a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    create_map,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    map_values,
    map_zip_with,
    nullifzero,
    posexplode,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from panelkit.functions.documents import (
    is_integer,
    is_text_or_number,
    parse_json_object,
)
from panelkit.functions.parsing import contains_any
from panelkit.operators.execution import evaluate_once, ensure_parallelism
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

# Each role is a standard dimension ID plus fallback keywords for matching non-standard IDs.
_CONTENTS_ROLE = "ContentsCode", ["contents"]
_REGION_ROLE = "Region", ["region"]
_CONSUMPTION_ROLE = "Konsumgrp", ["konsum", "consum"]
_TIME_ROLE = "Tid", [
    "tid",
    "time",
    "year",
    "aar",
    "år",
    "month",
    "maaned",
    "måned",
    "quarter",
    "kvartal",
    "week",
    "uke",
    "day",
    "dato",
    "date",
]


def _index_of(items: Column, item: Column | str | bool) -> Column:
    return nullifzero(array_position(items, item)).cast("int") - 1


def _find_first_index(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return _index_of(transform(items, predicate), True)


@dataclass(frozen=True)
class SliceRules:
    """Rules for selecting a dimension's members when none are requested. Positions are 0-based."""

    # Label keywords and codes that identify a dimension's total member.
    total_words: Sequence[str] = (
        "total",
        "all",
        "overall",
        "whole country",
        "veldmark",
        "entire",
    )
    total_codes: Sequence[str] = ("00", "0", "TOT", "TOTAL")
    # The whole country and its main cities, in priority order.
    preferred_regions: Sequence[str] = (
        "veldmark",
        "whole country",
        "ostervang",
        "brennhavn",
        "tindheim",
        "sundanger",
        "kvelsø",
    )
    max_regions: int = 50
    start_prefix: str = "1992"

    def total(self, codes: Column, labels: Column) -> Column:
        """Return a struct with the total member's ``pos`` and the rule that matched it (``chosen_by``)."""
        code_positions = [_index_of(codes, code) for code in self.total_codes]
        positions_by_rule = {
            "label": _find_first_index(
                labels, lambda label: contains_any(label, self.total_words)
            ),
            "code": coalesce(*code_positions, lit(None).cast("int")),
            "first": when(array_size(codes) > 0, 0),
        }
        candidates = [
            struct(position.alias("pos"), lit(rule_name).alias("chosen_by"))
            for rule_name, position in positions_by_rule.items()
        ]
        return get(
            F.filter(
                array(*candidates), lambda candidate: candidate["pos"].isNotNull()
            ),
            0,
        )

    def regions(self, codes: Column, labels: Column) -> Column:
        """Return up to ``max_regions`` structs with ``code`` and ``label``, preferred regions first."""
        terms = lit([term.lower() for term in self.preferred_regions]).cast(
            "array<string>"
        )

        def rank_member(code: Column, position: Column) -> Column:
            label = labels[position]
            rank = coalesce(
                _find_first_index(terms, lambda t: lower(label).contains(t)),
                array_size(terms),
            )
            priority = array(rank, position).alias("priority")
            return struct(priority, code.alias("code"), label.alias("label"))

        return F.slice(sort_array(transform(codes, rank_member)), 1, self.max_regions)

    def start(self, codes: Column) -> Column:
        """Return the position of the first code starting with ``start_prefix``, or null if none does."""
        return _find_first_index(codes, lambda code: code.startswith(self.start_prefix))

    def periods(self, codes: Column) -> Column:
        """Return the codes from :meth:`start` onward, or all codes if no start is found."""
        return F.slice(codes, zeroifnull(self.start(codes)) + 1, array_size(codes))


DEFAULT_RULES = SliceRules()


def _ordered_codes(entry: Column) -> Column:
    """Return a dimension's codes in index order. A malformed index yields a null array or element."""

    def to_indexed_code(member: Column) -> Column:
        code = when(is_integer(member["value"]), member["key"])
        return struct(
            member["value"].try_cast("bigint").alias("pos"), code.alias("code")
        )

    index_array, index_map = (
        try_variant_get(entry, "$.category.index", data_type)
        for data_type in ("array<variant>", "map<string,variant>")
    )
    return coalesce(
        transform(
            index_array, lambda code: when(is_text_or_number(code), code.cast("string"))
        ),
        sort_array(transform(map_entries(index_map), to_indexed_code))["code"],
    )


def _labels_in_order(entry: Column, codes: Column) -> Column:
    """Return each code's label. Map lookups are slow, so codes are matched by hash when they are unique."""
    labels = coalesce(
        try_variant_get(entry, "$.category.label", "map<string,string>"), create_map()
    )
    positions = map_from_arrays(codes, transform(codes, lambda _, position: position))
    members_by_code = map_zip_with(
        positions,
        labels,
        lambda _, position, label: struct(position.alias("pos"), label.alias("label")),
    )
    members = F.filter(
        map_values(members_by_code), lambda member: member["pos"].isNotNull()
    )
    has_unique_codes = array_size(array_distinct(codes)) == array_size(codes)
    fallback_labels = transform(codes, lambda code: labels[code])
    return when(has_unique_codes, sort_array(members)["label"]).otherwise(
        fallback_labels
    )


def _role_candidates(role: tuple[str, list[str]]) -> Column:
    standard_id, keywords = role
    keyword_matches = F.filter("dim_ids", lambda dim_id: contains_any(dim_id, keywords))
    return when(array_contains("dim_ids", standard_id), lit([standard_id])).otherwise(
        keyword_matches
    )


def build_catalog(documents: DataFrame) -> DataFrame:
    """Parse documents into one row per cube with ``dim_ids``, ordered ``codes`` and ``labels``, and roles.

    If a document cannot be parsed, ``problem`` holds the reason, and codes and labels are null.
    """

    def get_json_field(path: str, data_type: str) -> Column:
        return try_variant_get("json", path, data_type)

    parsed = evaluate_once(
        evaluate_once(documents, json=parse_json_object("document")),
        dim_ids=coalesce(
            get_json_field("$.id", "array<string>"),
            get_json_field("$.dimension.id", "array<string>"),
        ),
        described=get_json_field("$.dimension", "map<string,variant>"),
    )
    entries = transform("dim_ids", lambda dim_id: col("described")[dim_id])
    parse_error = (
        when(isnull("json"), "bad_json")
        .when(isnull("dim_ids"), "no_ids")
        .when(exists(entries, isnull), "no_dimension")
        .when(
            exists("codes", lambda codes: codes.isNull() | exists(codes, isnull)),
            "bad_index",
        )
    )
    cubes = evaluate_once(
        evaluate_once(parsed, codes=transform(entries, _ordered_codes)),
        problem=parse_error,
    )
    is_readable = isnull("problem")
    is_cpi = col("table_kind") == "cpi"
    return cubes.select(
        "cube_id",
        "problem",
        "dim_ids",
        when(is_readable, col("codes")).alias("codes"),
        when(is_readable, zip_with(entries, "codes", _labels_in_order)).alias("labels"),
        get(_role_candidates(_CONTENTS_ROLE), 0).alias("contents_dim"),
        get(_role_candidates(_REGION_ROLE), 0).alias("region_dim"),
        when(is_cpi, get(_role_candidates(_CONSUMPTION_ROLE), 0)).alias(
            "consumption_dim"
        ),
        _role_candidates(_TIME_ROLE).alias("time_dims"),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cube documents in ``data_dir`` and parse them with :func:`build_catalog`."""
    return build_catalog(
        ensure_parallelism(read_table(spark, data_dir, "cube_documents"))
    )


def filter_readable_cubes(catalog: DataFrame) -> DataFrame:
    """Return the cubes whose dimensions were all parsed successfully."""
    return catalog.filter("problem IS NULL")


def cube_status() -> Column:
    """Return a catalog row's status: ``ok`` if the cube can be sliced, otherwise the first failure reason."""
    return (
        when(isnotnull("problem"), col("problem"))
        .when(isnull("contents_dim"), "no_contents")
        .when(array_size("time_dims") == 0, "no_time")
        .when(exists("codes", lambda codes: array_size(codes) == 0), "no_members")
        .otherwise("ok")
    )


def member_count() -> Column:
    """Count the members across all dimensions of a catalog row."""
    return aggregate(
        "codes", lit(0).cast("bigint"), lambda acc, codes: acc + array_size(codes)
    )


def get_region_array(column_name: str) -> Column:
    """Return a catalog row's region ``codes`` or ``labels``, or null if it has no region dimension."""
    return get(column_name, _index_of(col("dim_ids"), col("region_dim")))


def _explode_dimensions(catalog: DataFrame, *array_columns: str) -> DataFrame:
    zipped = arrays_zip(col("dim_ids").alias("dim_id"), *array_columns)
    exploded = filter_readable_cubes(catalog).select(
        "cube_id", "time_dims", posexplode(zipped)
    )
    return exploded.selectExpr("cube_id", "time_dims", "pos AS dim_pos", "col.*")


def explode_members(catalog: DataFrame) -> DataFrame:
    """Explode the catalog to one row per cube, dimension and member."""
    dimensions = _explode_dimensions(catalog, "codes", "labels")
    exploded = dimensions.select("*", posexplode(arrays_zip("codes", "labels")))
    return exploded.selectExpr(
        "cube_id",
        "dim_id",
        "dim_pos",
        "col.codes AS code",
        "pos",
        "col.labels AS label",
    )


def get_dimension_roles(catalog: DataFrame) -> DataFrame:
    """Return the contents, region, consumption group and time dimensions of each readable cube."""
    is_usable = (isnotnull("contents_dim") & (array_size("time_dims") > 0)).alias(
        "usable"
    )
    role_columns = "contents_dim", "region_dim", "consumption_dim", "time_dims"
    return filter_readable_cubes(catalog).select("cube_id", *role_columns, is_usable)


def check_documents(catalog: DataFrame) -> DataFrame:
    """Return each cube's status, with dimension and member counts for readable cubes."""
    return catalog.select(
        "cube_id",
        cube_status().alias("status"),
        array_size("codes").alias("dimension_count"),
        member_count().alias("member_count"),
    )


def get_total_members(
    catalog: DataFrame, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the total member of each non-empty dimension."""
    dimensions = _explode_dimensions(catalog, "codes", "labels")
    with_totals = evaluate_once(
        dimensions, total=rules.total(col("codes"), col("labels"))
    )
    member_exprs = (
        "codes[total.pos] AS code",
        "labels[total.pos] AS label",
        "total.chosen_by",
    )
    return with_totals.filter("total IS NOT NULL").selectExpr(
        "cube_id", "dim_pos", "dim_id", *member_exprs
    )


def preferred_regions(
    catalog: DataFrame, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the regions of each cube that has a region dimension, and flag truncated lists."""
    regional_cubes = catalog.filter("region_dim IS NOT NULL")
    dimensions = evaluate_once(
        regional_cubes,
        codes=get_region_array("codes"),
        labels=get_region_array("labels"),
    )
    exploded = dimensions.withColumn(
        "truncated", array_size("codes") > rules.max_regions
    ).select("*", posexplode(rules.regions(col("codes"), col("labels"))))
    member_exprs = "region_dim AS dim_id", "col.code", "col.label"
    return exploded.selectExpr("cube_id", "pos + 1 AS rank", *member_exprs, "truncated")


def get_periods_from_start(
    catalog: DataFrame, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each time dimension's members from the start period onward, by position rather than value."""
    time_dimensions = _explode_dimensions(catalog, "codes").filter(
        "array_contains(time_dims, dim_id)"
    )
    return (
        evaluate_once(time_dimensions, start=rules.start(col("codes")))
        .withColumn("start_code", get("codes", col("start")))
        .select("*", posexplode("codes").alias("pos", "code"))
        .filter("pos >= coalesce(start, 0)")
        .select("cube_id", "dim_pos", "pos", "dim_id", "code", "start_code")
    )


def cube_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog, report unreadable cubes, and return the members of the readable cubes."""
    workspace = Workspace(spark, output_dir)
    catalog = workspace.tables.write("cube_catalog", read_catalog(spark, data_dir))
    unreadable_cubes = catalog.filter("problem IS NOT NULL").select(
        "cube_id", "problem"
    )
    workspace.reports.report("unreadable_cubes", unreadable_cubes)
    return explode_members(catalog)


def cube_dimension_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each cube's contents, region, consumption group and time dimensions."""
    return get_dimension_roles(read_catalog(spark, data_dir))


def cube_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each cube can be sliced, and return the reason if it cannot."""
    return check_documents(read_catalog(spark, data_dir))


def cube_total_members(
    spark: SparkSession, data_dir: str, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the member that represents the total in each dimension of each cube."""
    return get_total_members(read_catalog(spark, data_dir), rules)


def cube_preferred_regions(
    spark: SparkSession, data_dir: str, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return up to ``rules.max_regions`` regions per cube, with the whole country and main cities first."""
    return preferred_regions(read_catalog(spark, data_dir), rules)


def cube_periods_from_start(
    spark: SparkSession, data_dir: str, rules: SliceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each cube's time members from the start year onward."""
    return get_periods_from_start(read_catalog(spark, data_dir), rules)
