"""Tests that run jobs on small synthetic inputs and compare the output with hand-computed results."""

import math
from datetime import datetime

import numpy as np
import pytest
from fitloom.plans.catalog import all_jobs
from tests.support import read_report, write_columns

MORNING = datetime(2024, 3, 1, 9)
NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Provide a helper that runs a job on one table and returns sorted rows. Omitted input columns are null."""

    def run_job(job_name, table_name, *args, **columns):
        write_columns(tmp_path, table_name, tiny_dir, columns)
        return sorted(
            map(tuple, all_jobs()[job_name](spark, str(tmp_path), *args).collect()),
            key=repr,
        )

    return run_job


def test_semi_and_anti_joins(run):
    terms = [
        "spring",
        "spring",
        "spring",
        "autumn",
        "autumn",
        "autumn",
        "autumn",
        "Spring",
    ]
    student_ids = [1, 2, None, 1, 1, 3, None, 3]
    actual = run(
        "roster_semi_anti",
        "study_records",
        record_id=range(8),
        term=terms,
        student_id=student_ids,
    )
    assert [row[:2] for row in actual] == list(
        enumerate(["semi", "anti", "anti", "semi", "semi", "anti", "anti"])
    )


def test_maps_function_over_multiple_columns(run):
    actual = run(
        "screening_column_map",
        "screenings",
        patient_id=[1, 2],
        preg_count=[0, None],
        bmi=[20.5, math.nan],
    )
    assert actual == [
        (1, 1.0, None, None, None, None, 21.5, None, None, 2, 22.5),
        (2, *[None] * 8, 0, 0.0),
    ]


def test_collection_edits(run):
    tags = ["b", "quolvex7", "b", "camera", "a", "z"]
    posts = {
        "post_id": [1, 1, 2],
        "fetched_at": [MORNING, NOON, NOON],
        "hashtags": [["old"], [None, *tags], None],
    }
    tagged_row, untagged_row = run("hashtag_collection_edits", "posts", **posts)
    assert tagged_row[1:5] == (
        ["b", "quolvex7", "new", "camera", "a", "z"],
        tags[:5],
        "z",
        tags[:5],
    )
    assert tagged_row[5:7] == (
        [*tags * 4, "camera", "screen"],
        ["a", "b", "camera", "new", "screen", "z"],
    )
    assert tagged_row[7:] == (dict.fromkeys(tags, 10), "######")
    assert untagged_row == (
        2,
        [],
        [],
        None,
        [],
        ["camera", "screen"],
        ["camera", "new", "screen"],
        {"camera": 0},
        "",
    )


def test_pixel_selection(run):
    image = np.zeros((8, 8), int)
    image[0, 3], image[0, 5], image[7, 3], image[6, 0] = 9, 9, 2, 1
    pixels = [image.ravel().tolist(), [1] * 63, [17] * 64]
    (row,) = run(
        "image_pixel_selection", "digit_images", image_id=[1, 2, 3], pixels=pixels
    )
    _, row_argmax, selected_pixels, bright_pixels, filled, summed = row
    assert (row_argmax, selected_pixels, bright_pixels) == (
        [3, 0, 0, 0, 0, 0, 0, 3],
        [2, 1, 0, 0, 0, 0, 0, 9],
        [9, 9],
    )
    assert (filled, summed) == (
        (7 * (image == 9)).tolist(),
        (image + np.eye(8)).tolist(),
    )


def test_glm_inference_on_two_groups(run):
    """With a binary predictor, each GLM family fits both group means exactly and has closed-form standard errors."""
    records = {
        "hours_studied": [0, 0, 0, 1, 1, 1],
        "test_grade": [1, 2, 3, 2, 4, 6],
        "passed": [0, 0, 1, 0, 1, 1],
    }
    actual = {
        row[:2]: row[2:]
        for row in run(
            "grade_glm_inference", "study_records", record_id=range(6), **records
        )
    }
    expected_by_family = {
        "gaussian": (2, 2.5, 2.5 * 2 / 3),
        "binomial": (2 * math.log(2), 1, 3),
        "poisson": (math.log(2), 1, 1 / 6 + 1 / 12),
        "negative_binomial": (math.log(2), 1, 3 / 6 + 5 / 12),
        "gamma": (math.log(2), 0.25, 0.25 * 2 / 3),
        "inverse_gaussian": (math.log(2), 3 / 32, 3 / 32 * 2),
    }
    for family, (slope, dispersion, variance) in expected_by_family.items():
        std_error = math.sqrt(variance)
        z_value = slope / std_error
        margin = 1.959964 * std_error
        wald_stats = (
            z_value,
            math.erfc(z_value / math.sqrt(2)),
            slope - margin,
            slope + margin,
        )
        assert actual[family, "slope"] == pytest.approx(
            (slope, dispersion, std_error, *wald_stats)
        )
    assert actual["poisson", "intercept"][:3] == pytest.approx(
        (math.log(2), 1, math.sqrt(1 / 6))
    )

    perfect_fit_records = {
        "hours_studied": [0, 0, 1, 1],
        "test_grade": [5, 5, 9, 9],
        "passed": [0, 0, 1, 1],
    }
    assert (
        run(
            "grade_glm_inference",
            "study_records",
            record_id=range(4),
            **perfect_fit_records
        )
        == []
    )


def test_scaling_set_relation_sales_and_class_count_reports(run, tmp_path):
    output_dir = str(tmp_path / "out")
    run(
        "flower_scaling",
        "flowers",
        output_dir,
        flower_id=[1, 2],
        petal_length=[2, 6],
        petal_width=[1, 1],
    )
    scaling = read_report(output_dir, "scaling")
    expected = {
        "before": [4, 2, 2, 6],
        "standardized": [0, 1, -1, 1],
        "min_max": [0.5, 0.5, 0, 1],
    }
    assert {
        stage: [values[0] for values in scaling[stage].values()] for stage in expected
    } == expected

    rosters = {
        "record_id": range(3),
        "student_id": [1, 1, 2],
        "term": ["spring", "autumn", "autumn"],
    }
    run("roster_set_operations", "study_records", output_dir, **rosters)
    relations = read_report(output_dir, "set_relations").iloc[0]
    assert relations[["is_disjoint", "is_subset", "is_superset"]].tolist() == [
        False,
        True,
        False,
    ]

    sales = {
        "series_id": [1] * 3,
        "sales_month": ["2020-01", "2020-02", "later"],
        "units": [1, 0, 1],
    }
    run(
        "sales_series_prepare",
        "monthly_sales",
        output_dir,
        reported_at=[NOON] * 3,
        **sales
    )
    assert read_report(output_dir, "validation") == {
        "used": 1,
        "invalid_month": 1,
        "replaced_or_not_positive": 1,
    }

    run(
        "screening_split_folds",
        "screenings",
        output_dir,
        patient_id=range(10),
        outcome=[1] * 10,
    )
    assert read_report(output_dir, "classes_by_split").set_index(
        "split"
    ).row_count.to_dict() == {"train": 7, "test": 3}
