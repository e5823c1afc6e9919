"""Resolve the codes of cube cells to dimension members.

Most cubes have few members, so their cells are joined once to the catalog row and the codes are looked up
in that row. This shuffles the cells at most once, regardless of the number of dimensions. When the in-row
lookup would be slow, the codes are joined to a member table instead. Both strategies spread hot keys
across multiple tasks to handle skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    col,
    collect_list,
    exists,
    find_in_set,
    flatten,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelkit.operators.joins import lookup_join, salted_join
from panelkit.plans.cube_catalog import member_count
from panelkit.sources.scratch import materialize

CUBE_KEY = ["cube_id"]
MAX_MEMBERS_TO_SEARCH = 1000

_COORDINATE_KEY = ["cube_id", "member_codes"]
_MEMBER_KEY = ["cube_id", "dim_pos", "code"]


def _locate_by_search(cells: DataFrame) -> DataFrame:
    positions = transform(
        "member_codes",
        lambda code, dim_pos: zeroifnull(find_in_set(code, get("code_lists", dim_pos))),
    )
    labels = transform(
        "positions", lambda position, dim_pos: get(get("labels", dim_pos), position - 1)
    )
    return cells.withColumn("positions", positions).withColumn("member_labels", labels)


def _locate_by_join(cells: DataFrame, cubes: DataFrame) -> DataFrame:
    def build_member(code: Column, index: Column) -> Column:
        label = get(get("labels", col("dim_pos")), index)
        return struct(
            code.alias("code"), (index + 1).alias("position"), label.alias("label")
        )

    members = (
        cubes.select("*", posexplode("codes").alias("dim_pos", "listed"))
        .select("cube_id", "dim_pos", inline(transform("listed", build_member)))
        .groupBy(*_MEMBER_KEY)
        .agg(
            F.min("position").alias("position"),
            min_by("label", "position").alias("label"),
        )
    )
    coordinates = materialize(cells.select(*_COORDINATE_KEY).distinct())
    codes = coordinates.select("*", posexplode("member_codes").alias("dim_pos", "code"))
    coordinate_lookup = (
        salted_join(codes, members, _MEMBER_KEY, "left")
        .groupBy(*_COORDINATE_KEY)
        .agg(
            sort_array(collect_list(struct("dim_pos", "position", "label"))).alias(
                "found"
            )
        )
    )
    matches = transform("member_codes", lambda _, dim_pos: get("found", dim_pos))
    new_columns = {
        "positions": transform(matches["position"], zeroifnull),
        "member_labels": matches["label"],
    }
    return (
        salted_join(cells, coordinate_lookup, _COORDINATE_KEY, "left")
        .withColumns(new_columns)
        .drop("found")
    )


def locate_cells(cells: DataFrame, cubes: DataFrame, how: str) -> DataFrame:
    """Join cells (``inner`` or ``left``) to a materialized table of cube ``codes`` and optional ``labels``.

    Adds the cube's ``dimension_count`` and other columns, plus each code's 1-based first position in
    ``positions`` and its label in ``member_labels``. Unknown codes get position 0 and a null label.
    """
    if "labels" not in cubes.columns:
        cubes = cubes.withColumn("labels", lit(None).cast("array<array<string>>"))
    # Searching a comma-separated string is several times faster than searching an array.
    has_commas = exists(flatten("codes"), lambda code: code.contains(","))
    is_searchable = (member_count() <= MAX_MEMBERS_TO_SEARCH) & ~has_commas
    code_lists = transform(
        "codes", lambda codes: when(array_size(codes) > 0, array_join(codes, ","))
    )
    flagged_cubes = cubes.withColumn("searchable", is_searchable)
    lookup = flagged_cubes.withColumns(
        {
            "dimension_count": array_size("codes"),
            "code_lists": when(col("searchable"), code_lists),
            "labels": when(col("searchable"), col("labels")),
        }
    )
    joined = lookup_join(cells, lookup.drop("codes"), CUBE_KEY, how)

    located = _locate_by_search(joined.filter("searchable IS NOT FALSE"))
    if not (unsearchable_cubes := flagged_cubes.filter("NOT searchable")).isEmpty():
        located = located.unionByName(
            _locate_by_join(joined.filter("NOT searchable"), unsearchable_cubes)
        )
    return located.drop("searchable", "code_lists", "labels")


def has_expected_length() -> Column:
    """Check that a cell from :func:`locate_cells` has exactly one code per dimension. Never null."""
    return (array_size("member_codes") == col("dimension_count")).eqNullSafe(True)


def is_valid() -> Column:
    """Check that a cell from :func:`locate_cells` has the expected length and no unknown codes. Never null."""
    return has_expected_length() & ~array_contains("positions", 0)
