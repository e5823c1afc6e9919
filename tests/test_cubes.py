"""Test cube slicing with custom rules and the code paths used only for large cubes."""

import pytest

from panelkit.operators import joins
from panelkit.plans import cube_lookup, cube_slices, cube_slices_sql
from panelkit.plans.cube_catalog import SliceRules
from panelkit.sources.workspace import Workspace
from tests.builders import cube_row, dimension, collect_sorted
from tests.compare import assert_same_rows, run_sql


def test_slicing_applies_custom_rules_and_records_selections(
    spark, tables_of, tmp_path
):
    dimensions = {
        "Region": dimension(["1", "2", "3"], {"3": "Capital"}),
        "Kind": dimension(["a", "b"], {"a": "Small houses", "b": "Sum"}),
        "ContentsCode": dimension(["x"]),
        "Tid": dimension(["2001", "2000", "1999"]),
    }
    data_dir = tables_of(
        cube_documents=[cube_row(1, dimensions), cube_row(2, text="{")]
    )
    rules = SliceRules(
        total_words=["sum"],
        preferred_regions=["capital"],
        max_regions=2,
        start_prefix="2000",
    )
    cube_slices.slice_cubes_default(spark, data_dir, str(tmp_path), rules)
    selections = Workspace(spark, str(tmp_path)).tables.read("cube_selections")
    assert collect_sorted(selections, "cube_id", "selected", "warning") == [
        (1, [["3", "1"], ["b"], ["x"], ["2000", "1999"]], "regions cut to 2"),
        (2, None, "not sliced: bad_json"),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (cube_slices.label_cube_cells, cube_slices_sql.LABELLED_CELLS),
        (cube_slices.cube_cell_check, cube_slices_sql.CELL_CHECK),
        (cube_slices.slice_cubes_requested, cube_slices_sql.REQUESTED_SLICES),
    ],
    ids=["labels", "check", "requests"],
)
def test_join_based_member_lookup_matches_reference_sql(
    spark, odd_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(cube_lookup, "MAX_MEMBERS_TO_SEARCH", 3)
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))


def test_two_sided_skew_join_does_not_drop_or_duplicate_rows(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 2)
    actual = cube_slices.slice_cubes_requested(spark, odd_dir)
    assert_same_rows(actual, run_sql(odd_dir, cube_slices_sql.REQUESTED_SLICES))


def test_codes_may_contain_commas(spark, tables_of):
    cubes = [
        cube_row(1, {"D": dimension(["a", "b"])}),
        cube_row(2, {"D": dimension(["a,b"])}),
    ]
    cells = [
        {"cube_id": cube_id, "member_codes": [code]}
        for cube_id in (1, 2)
        for code in ("a", "b", "a,b")
    ]
    actual = cube_slices.cube_cell_check(
        spark, tables_of(cube_documents=cubes, cube_cells=cells)
    )
    assert collect_sorted(actual, "cube_id", "valid") == [(1, 2), (2, 1)]


def test_high_cardinality_dimension_is_not_truncated(spark, tables_of):
    labels = {f"{i:06}": f"Tract {i}" for i in range(50_000)}
    cells = [{"cube_id": 1, "member_codes": [code]} for code in labels]
    data_dir = tables_of(
        cube_documents=[cube_row(1, {"Region": dimension([*labels], labels)})],
        cube_cells=cells,
    )
    actual = cube_slices.label_cube_cells(spark, data_dir).selectExpr(
        "member_codes[0]", "member_labels[0]"
    )
    assert dict(actual.collect()) == labels
