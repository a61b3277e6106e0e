"""Test that train/test splits meet their class quotas and do not depend on partitioning."""

import math

import pytest

from bounceback.definitions import KEY, LABEL
from bounceback.operators import splits
from bounceback.queries import inputs, modelling
from tests.support import as_pandas, index_by_key, read_pandas_table


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 920, 1: 81}, {0: 231, 1: 20}),
        ({0: 2, 1: 6}, {0: 0, 1: 2}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 5}, {1: 2}),
        ({}, {}),
    ],
)
def test_leftover_rows_are_allocated_by_remainder_then_class_size_then_label(
    sizes, quotas
):
    assert splits.allocate_test_counts(sizes) == quotas


@pytest.mark.parametrize("tables", ["learnable", "one-class", "empty"])
def test_stratified_split_fills_each_quota_exactly(
    spark, data_dirs, as_if_large, tables
):
    labelled_pdf = read_pandas_table(data_dirs[tables], "study_cohort").dropna(
        subset=LABEL
    )
    split_pdf = as_pandas(modelling.stratified_split(spark, data_dirs[tables]))
    assert sorted(split_pdf[KEY]) == sorted(labelled_pdf[KEY])
    quotas = splits.allocate_test_counts(labelled_pdf[LABEL].value_counts().to_dict())
    assert split_pdf.query("split == 'test'")[LABEL].value_counts().to_dict() == quotas


def test_split_depends_on_seed_but_not_on_partitioning(spark, data_dirs):
    cohort_df = inputs.cohort(spark, data_dirs["learnable"])
    split_by_key = index_by_key(splits.stratified_split(cohort_df), KEY, "split")
    assert (
        index_by_key(splits.stratified_split(cohort_df.repartition(5)), KEY, "split")
        == split_by_key
    )
    assert (
        index_by_key(splits.stratified_split(cohort_df, seed=1), KEY, "split")
        != split_by_key
    )
    first_half = [
        split_by_key[key] for key in sorted(split_by_key)[: len(split_by_key) // 2]
    ]
    assert first_half.count("test") / len(first_half) == pytest.approx(0.25, abs=0.04)


@pytest.mark.parametrize("tables", ["awkward", "sf0.001", "sf0.01", "sf0.1"])
def test_grouped_split_has_no_patient_overlap_and_holds_out_a_quarter(
    spark, data_dirs, tables
):
    split_pdf = as_pandas(modelling.patient_grouped_split(spark, data_dirs[tables]))
    assert (
        len(split_pdf)
        == read_pandas_table(data_dirs[tables], "study_cohort")[LABEL].count()
    )
    assert split_pdf.groupby("patient_id")["split"].nunique().max() == 1
    for _, class_pdf in split_pdf.groupby(LABEL):
        tolerance = 2 * math.sqrt((class_pdf["patient_id"].value_counts() ** 2).sum())
        assert (
            abs((class_pdf["split"] == "test").sum() - len(class_pdf) / 4) <= tolerance
        )
