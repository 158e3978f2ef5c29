import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.names import clean_name, sanitize_names
from riskloom.operators.feature_tables import (
    feature_names,
    join_features,
    pack_features,
    project_features,
    select_features,
    to_long,
    unpack_features,
)
from riskloom.operators.joins import join_all, get_latest_rows, deduplicate_by_version
from riskloom.plans.applications import sanitize_feature_names
from riskloom.plans.applications_sql import JOINT_ENCODING
from tests.support import NAN, rows, run_sql


def test_clean_name_preserves_unicode_alphanumerics():
    assert clean_name("c_Spouse, partner") == "c_Spouse__partner"
    assert clean_name("Café 商店/½😀") == "Café_商店_½_"


@settings(database=None, deadline=None)
@given(st.text())
def test_clean_name_replaces_only_non_alphanumerics(text):
    assert clean_name(text) == "".join(
        c if unicodedata.category(c)[0] in "LN" else "_" for c in text
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text("aA_ -12", min_size=1, max_size=4), unique=True))
def test_sanitized_names_are_unique_and_order_independent(features):
    names = sanitize_names(features, reserved=["a"])
    assert len({name.lower() for name in [*names, "a"]}) == len(features) + 1
    assert all(
        name.startswith(clean_name(feature)) for name, feature in zip(names, features)
    )
    assert sanitize_names(features[::-1], reserved=["a"]) == names[::-1]


def test_collision_suffixes_skip_existing_feature_names():
    assert sanitize_names(["x y", "X-Y", "x_y_1"]) == ["x_y_3", "X_Y_2", "x_y_1"]


def test_feature_names_are_preserved_across_layouts_and_parquet_round_trip(
    spark, table, tmp_path
):
    features = [
        ("job_Working", "x"),
        ("job_working", "x + 1"),
        ("a.b, `c`", "double('NaN')"),
        ("ID", "0"),
    ]
    project_features(table("id int, x int", (1, 5)), ["id"], features).write.parquet(
        str(tmp_path / "wide")
    )
    packed_df = pack_features(spark.read.parquet(str(tmp_path / "wide")), ["id"])
    assert feature_names(packed_df) == [name for name, _ in features]
    assert unpack_features(packed_df).columns == [
        "id",
        "job_Working_1",
        "job_working_2",
        "a_b___c_",
        "ID_1",
    ]
    assert rows(to_long(pack_features(unpack_features(packed_df), ["id"]))) == [
        (1, "ID", 0),
        (1, "a.b, `c`", None),
        (1, "job_Working", 5),
        (1, "job_working", 6),
    ]


def test_select_features_uses_requested_order_and_rejects_unknown_names(table):
    packed_df = pack_features(
        table("id int, a int, b int, c int", (1, 10, 20, 30)), ["id"]
    )
    assert rows(select_features(packed_df, ["c", "a"])) == [(1, [30, 10])]
    assert rows(to_long(select_features(packed_df, []))) == []
    with pytest.raises(ValueError, match="'d'"):
        select_features(packed_df, ["a", "d"])


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(2, [20, 1, 2])]),
        ("left", [(1, [10, None, None]), (2, [20, 1, 2])]),
        ("full", [(1, [10, None, None]), (2, [20, 1, 2]), (3, [None, 3, 4])]),
    ],
)
def test_joined_features_are_null_for_unmatched_keys(table, how, expected):
    left_df = pack_features(table("id int, a int", (1, 10), (2, 20)), ["id"])
    right_df = pack_features(
        table("id int, b int, c int", (2, 1, 2), (3, 3, 4)), ["id"]
    )
    joined_df = join_features([left_df, right_df], "id", how)
    assert feature_names(joined_df) == ["a", "b", "c"]
    assert rows(joined_df) == expected


def test_join_all_suffixes_colliding_column_names(table):
    joined_df = join_all(
        [table("id int, v int", (1, 10)), table("id int, v int", (2, 20))], "id", "full"
    )
    assert joined_df.columns == ["id", "v_x", "v_y"]
    assert rows(joined_df) == [(1, 10, None), (2, None, 20)]


def test_get_latest_rows_keeps_ties_and_duplicates_but_drops_null_times(table):
    records = [
        (1, -1, "0"),
        (1, 0, "C"),
        (1, 0, "X"),
        (1, 0, "X"),
        (1, None, "5"),
        (2, -7, None),
    ]
    latest_df = get_latest_rows(
        table("loan int, month int, status string", *records), ["loan"], "month"
    )
    assert rows(latest_df) == [(1, 0, "C"), (1, 0, "X"), (1, 0, "X"), (2, -7, None)]


def test_deduplicate_by_version_keeps_entire_latest_row(table):
    versions_df = table(
        "version int, id int, x double",
        (2, 1, None),
        (1, 1, 5.0),
        (1, 2, 7.0),
        (0, 2, NAN),
    )
    assert rows(deduplicate_by_version(versions_df, ["id"], "version")) == [
        (1, 2, 7.0),
        (2, 1, None),
    ]


def test_each_application_feature_has_unique_sanitized_name(spark, damaged_data_dir):
    report = sanitize_feature_names(spark, damaged_data_dir).collect()
    expected = run_sql(
        f"SELECT DISTINCT feature FROM ({JOINT_ENCODING})", damaged_data_dir
    )["feature"].to_pylist()
    assert sorted(row.feature for row in report) == sorted(expected)
    assert len({row.final_name.lower() for row in report}) == len(report)
    assert any(row.clashes for row in report)
    for row in report:
        assert row.clashes == (
            sum(other.clean_name.lower() == row.clean_name.lower() for other in report)
            > 1
        )
        assert row.final_name.startswith(row.clean_name) and (
            row.clashes or row.final_name == row.clean_name
        )
