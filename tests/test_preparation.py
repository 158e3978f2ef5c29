import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskloom.operators.checks import DataQualityError
from riskloom.operators.encoding import FlagEncoder
from riskloom.operators.feature_tables import feature_names, pack_features
from riskloom.operators.levels import find_levels
from riskloom.operators.preparation import (
    ColumnDropper,
    FeaturePacker,
    MeanImputer,
    ModeImputer,
    RangeScaler,
    SparseColumnDropper,
    with_missing_flags,
)
from riskloom.operators.stages import FunctionStage
from riskloom.plans import applications
from riskloom.plans.applications_sql import TRAINING_LEVEL_FLAGS, UNSEEN_LEVELS
from riskloom.sources.tables import (
    read_applicants,
    read_labelled,
    read_stored,
    read_unlabelled,
)
from tests.support import EDGE_CASE_LEVELS, NAN, assert_matches_sql, copy_data, rows


@pytest.mark.parametrize(
    ("null_flag", "values", "columns"),
    [
        ("never", ["b", "a", None], ["c_a", "c_b"]),
        ("if_seen", ["b", "a"], ["c_a", "c_b"]),
        ("if_seen", ["z", "nan", None], ["c_nan", "c_z"]),
        ("always", ["b", "a"], ["c_a", "c_b", "c_nan"]),
    ],
)
def test_null_flag_option_controls_null_indicator_column(
    table, null_flag, values, columns
):
    df = table("c string", *zip(values))
    assert FlagEncoder(null_flag=null_flag).fit(df).transform(df).columns == columns


def test_edge_case_levels_are_one_hot_encoded(table):
    df = table("id int, c string", *enumerate(sorted(EDGE_CASE_LEVELS)))
    packed_df = pack_features(FlagEncoder().fit(df).transform(df), ["id"])
    assert feature_names(packed_df) == [
        f"c_{level}" for level in sorted(EDGE_CASE_LEVELS)
    ]
    assert all(
        flags.index(1) == key and sum(flags) == 1 for key, flags in rows(packed_df)
    )


def test_unseen_levels_produce_zeros_catch_all_flag_or_error(table):
    train_df = table("id int, c string", (1, "a"), (2, "b"))
    test_df = table("id int, c string", (3, "b"), (4, "B"), (5, None))
    zeros, catch_all, strict = (
        FlagEncoder(unseen=policy).fit(train_df)
        for policy in ("zeros", "catch_all", "error")
    )
    assert rows(zeros.transform(test_df)) == [(3, 0, 1), (4, 0, 0), (5, 0, 0)]
    assert rows(zeros.unseen_levels(test_df)) == [("c", "B", 1), ("c", "nan", 1)]
    assert rows(catch_all.transform(test_df)) == [
        (3, 0, 1, 0),
        (4, 0, 0, 1),
        (5, 0, 0, 1),
    ]
    assert rows(catch_all.set_flags(test_df, "id")) == [
        (3, "c", 1, 3, False),
        (4, "c", 2, 3, True),
        (5, "c", 2, 3, True),
    ]
    assert rows(strict.transform(train_df)) == [(1, 1, 0), (2, 0, 1)]
    with pytest.raises(SparkRuntimeException, match="c has the unseen level B"):
        strict.transform(test_df.filter("id < 5")).collect()


def test_find_levels_raises_when_max_levels_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        find_levels(spark.range(11).selectExpr("string(id) AS c"), ["c"], max_levels=10)


def test_drops_only_columns_strictly_above_missing_threshold(table):
    df = table("a int, b double", (None, None), (1, NAN), (1, 1.0), (1, 1.0), (1, 1.0))
    assert SparseColumnDropper().fit(df).transform(df).columns == ["a"]
    with pytest.raises(ValueError, match="'c'"):
        ColumnDropper(["c"]).transform(df)


def test_mode_imputer_breaks_ties_by_lowest_code_point(table):
    df = table(
        "c string, empty string",
        ("😀", None),
        ("😀", None),
        ("～", None),
        ("～", None),
        (None, None),
    )
    imputed_df = ModeImputer().fit(df).transform(df.filter("c IS NULL"))
    assert rows(imputed_df) == [("～", None)]


def test_mean_imputer_uses_training_means_and_drops_all_missing_column(table):
    imputer = MeanImputer().fit(
        table("x int, empty double", (10, NAN), (None, None), (30, None))
    )
    assert rows(
        imputer.transform(table("x int, empty double", (None, 1.0), (1000, 1.0)))
    ) == [(20,), (1000,)]


def test_range_scaler_does_not_clip_and_maps_constant_to_zero(table):
    schema = "x double, constant int, empty double"
    scaler = RangeScaler().fit(table(schema, (10.0, 3, None), (30.0, 3, None)))
    scaled_df = scaler.transform(
        table(schema, (NAN, 3, 1.0), (20.0, 3, 1.0), (40.0, 5, 1.0))
    )
    assert rows(scaled_df) == [(None, 0, None), (0.5, 0, None), (1.5, 2, None)]


def test_fitted_and_unfitted_pipelines_can_be_saved_and_loaded(table, tmp_path):
    df = table(
        "id int, x double, c string, sparse int",
        *[(i, i / 3 or None, "aA"[i % 2], None) for i in range(9)],
    )
    stages = (
        SparseColumnDropper,
        ModeImputer,
        MeanImputer,
        RangeScaler,
        FlagEncoder,
        FeaturePacker,
    )
    pipeline = Pipeline(
        stages=[
            FunctionStage.of(with_missing_flags, columns=["x"]),
            *(stage(["id"]) for stage in stages),
        ]
    )
    pipeline.save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(df).save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    assert rows(loaded_model.transform(df)) == rows(pipeline.fit(df).transform(df))
    extra_column_df = loaded_model.transform(df.withColumn("extra", F.lit(1)))
    assert feature_names(extra_column_df) == ["x", "x_is_null", "c_A", "c_a"]


def test_repair_categories_is_idempotent(spark, damaged_data_dir):
    cleaned_df = applications.clean_application_categories(spark, damaged_data_dir)
    assert rows(applications.repair_categories(cleaned_df)) == rows(cleaned_df)


def test_wide_encodings_put_numeric_columns_first_and_share_schema(
    spark, small_data_dir
):
    df = read_applicants(spark, small_data_dir)
    numeric_dtypes = [column for column in df.dtypes if column[1] != "string"]
    assert (
        applications.fit_rule_based_encoder(df)
        .transform(df)
        .dtypes[: len(numeric_dtypes)]
        == numeric_dtypes
    )
    input_dfs = read_labelled(spark, small_data_dir), read_unlabelled(
        spark, small_data_dir
    )
    labelled_df, unlabelled_df = applications.split_by_origin(
        applications.encode_jointly(*input_dfs)
    )
    assert labelled_df.schema == unlabelled_df.schema
    assert [labelled_df.count(), unlabelled_df.count()] == [
        input_df.count() for input_df in input_dfs
    ]


@pytest.mark.parametrize(
    ("job", "offender"),
    [
        (applications.clean_application_categories, "name_education_type"),
        (applications.preprocess_applications, "name_education_type"),
        (applications.baseline_preprocessing, "organization_type"),
    ],
)
def test_quality_violations_are_logged_and_raise_in_strict_mode(
    spark, data_dir, caplog, job, offender
):
    job(spark, data_dir)
    assert offender in caplog.text
    with pytest.raises(DataQualityError, match=offender):
        job(spark, data_dir, strict=True)


def test_strict_encoding_raises_on_unseen_level(spark, data_dir):
    with pytest.raises(DataQualityError, match="organization_type"):
        applications.encode_with_training_levels(spark, data_dir, strict=True)


def test_high_cardinality_text_is_encoded_as_categorical(
    spark, damaged_data_dir, tmp_path
):
    def add_free_text(name, table):
        if name != "application_train":
            return table
        ids = range(37_500)
        free_text_rows = pa.table(
            {
                "sk_id_curr": ids,
                "organization_type": [f"employer {n % 3 and n}" for n in ids],
            }
        )
        return pa.concat_tables([table, free_text_rows], promote_options="default")

    input_dir = copy_data(damaged_data_dir, tmp_path, add_free_text)
    flags_df = applications.encode_with_training_levels(
        spark, input_dir, f"{input_dir}/out"
    )
    assert_matches_sql(flags_df, TRAINING_LEVEL_FLAGS, input_dir)
    stored_rows = rows(
        read_stored(spark, f"{input_dir}/out", "features").select(
            "sk_id_curr", "organization_type"
        )
    )
    expected_df = flags_df.filter("column_name = 'organization_type'").selectExpr(
        "sk_id_curr", "flag_index", "n_flags", "1"
    )
    assert [
        (key, flags.index(1), len(flags), sum(flags)) for key, flags in stored_rows
    ] == rows(expected_df)
    assert_matches_sql(
        applications.unseen_application_levels(spark, input_dir),
        UNSEEN_LEVELS,
        input_dir,
    )
    assert (
        applications.sanitize_feature_names(spark, input_dir)
        .select("final_name")
        .distinct()
        .count()
        > 25_000
    )
