"""Jobs over readings without rows, and over input files that change during a session."""

import pytest

from heliocast.plans import models
from heliocast.plans.inputs import clean_table, raw
from heliocast.session import scratch_path

TABLES = ["pv_readings", "weather_obs", "pv_sites"]


def copy(spark, source, target, readings):
    for name in TABLES:
        rows = raw(spark, source, name)
        (rows.where(readings) if name == "pv_readings" else rows).write.mode("overwrite").parquet(
            f"{target}/{name}.parquet")


@pytest.fixture(scope="module")
def unread(spark, sf01):
    folder = scratch_path(spark, "unread")
    copy(spark, sf01, folder, "false")
    return folder


@pytest.mark.parametrize("job", [
    models.ols_fit, models.ridge_fit, models.elastic_net_fit, models.huber_fit, models.boosted_tree_regression,
    models.subsampled_boosted_regression, models.screen_and_fit, models.calibration_table,
    models.residual_histogram, models.permutation_importance, models.pca_components_95, models.pca_loadings,
    models.nystroem_kernel_features, models.kernel_embedding_2d, models.feature_set_comparison])
def test_models_of_no_readings_have_no_rows(spark, unread, job):
    assert job(spark, unread).count() == 0


@pytest.mark.parametrize("job", [
    models.ridge_fit, models.calibration_table, models.residual_histogram, models.permutation_importance,
    models.pca_components_95, models.pca_loadings, models.nystroem_kernel_features, models.kernel_embedding_2d,
    models.screen_and_fit])
def test_empty_results_have_the_columns_of_full_ones(spark, sf01, unread, job):
    assert job(spark, unread).dtypes == job(spark, sf01).dtypes


def test_changed_input_files_give_a_new_clean_table(spark, sf01):
    folder = scratch_path(spark, "changing")
    copy(spark, sf01, folder, "year(loaded_at) <= 2015")
    before = clean_table(spark, folder)
    assert clean_table(spark, folder) is before
    rows = before.count()
    copy(spark, sf01, folder, "true")
    assert clean_table(spark, folder).count() != rows
