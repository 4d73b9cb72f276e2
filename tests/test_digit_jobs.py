"""Validate image jobs by held-out accuracy and approximate jobs against exact results."""

import json

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.plans import numeric
from tests.support import frame, read_pandas


@pytest.fixture(scope="module")
def images(data_dir):
    images_df = (
        read_pandas(data_dir, "digit_images")
        .dropna(subset="pixels")
        .sort_values("image_id")
    )
    return images_df[
        [
            len(pixels) == 64 and ((pixels >= 0) & (pixels <= 16)).all()
            for pixels in images_df.pixels
        ]
    ].set_index("image_id")


def held_out_accuracy(df, prediction_col="predicted", label_col="digit"):
    return (df[prediction_col] == df[label_col])[df.split == "test"].mean()


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    lineitem_df = read_pandas(data_dir, "lineitem")
    profile_df = frame(numeric.approx_column_profile(spark, data_dir), "column_name")
    assert len(profile_df) == 4
    for row in profile_df.itertuples():
        values = lineitem_df[row.column_name][np.isfinite(lineitem_df[row.column_name])]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_count == pytest.approx(values.nunique(), rel=0.03)
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3), strict=True
        ):
            assert (
                np.mean(values < quartile) - 0.005
                <= probability
                <= np.mean(values <= quartile) + 0.005
            )
