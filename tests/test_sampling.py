import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import HEADER, INF, NAN, create_df, make_transaction
from tests.comparing import assert_same_rows, to_tuples
from txnrisk import schemas
from txnrisk.jobs.generating import generate_dataset
from txnrisk.operators import synthetic
from txnrisk.operators.sampling import EmptyClassError, Sampler, count_classes
from txnrisk.plans import preparation
from txnrisk.sources.csv_files import read_payments_csv
from txnrisk.sources.tables import read_table


def create_labelled_df(spark, fraud_count: int, valid_count: int, others: int = 0):
    txn_id = F.col("txn_id")
    label = (
        F.when(txn_id < fraud_count, 1)
        .when(txn_id < fraud_count + valid_count, 0)
        .when(txn_id % 2 == 0, 2)
    )
    return (
        spark.range(fraud_count + valid_count + others)
        .toDF("txn_id")
        .withColumn("class_label", label)
    )


def is_within_tolerance(count: int, expected: float) -> bool:
    return abs(count - expected) <= 4 * math.sqrt(expected)


def count_by_class_and_split(df) -> Counter:
    return Counter(to_tuples(df.select("class_label", "side")))


def test_undersampling_keeps_all_fraud_and_balances_classes(spark, caplog):
    with caplog.at_level("INFO", "txnrisk"):
        sampled_df = Sampler().undersample(
            create_labelled_df(spark, 2_000, 50_000, others=500)
        )
    label_counts = Counter(label for _, label in to_tuples(sampled_df))
    assert (
        set(label_counts) == {0, 1}
        and label_counts[1] == 2_000
        and is_within_tolerance(label_counts[0], 2_000)
    )
    assert (
        f"50000 valid rows to 2000 fraud and {label_counts[0]} valid rows"
        in caplog.text
    )


def test_undersampling_keeps_all_rows_when_fraud_is_majority_class(spark):
    assert Sampler().undersample(create_labelled_df(spark, 30, 10)).count() == 40


def test_undersampled_history_rows_are_unchanged(spark, odd_tables):
    history_df = read_table(spark, odd_tables, "card_txns")
    sampled_df = preparation.undersample_valid_rows(spark, odd_tables)
    assert set(map(repr, to_tuples(sampled_df))) < set(map(repr, to_tuples(history_df)))
    assert count_classes(sampled_df).fraud_rows == count_classes(history_df).fraud_rows


@pytest.mark.parametrize(("frauds", "valid"), [(0, 10), (10, 0), (0, 0)])
def test_empty_class_raises_descriptive_error(spark, frauds, valid):
    for method in (
        Sampler.undersample,
        Sampler.balance_then_split,
        Sampler.split_then_balance,
    ):
        with pytest.raises(EmptyClassError, match="Both classes are needed"):
            method(Sampler(), create_labelled_df(spark, frauds, valid, others=4))


def test_split_covers_all_rows_and_holds_out_20_percent_per_class(spark, tables):
    counts = count_by_class_and_split(preparation.train_test_split(spark, tables))
    assert counts.total() == read_table(spark, tables, "card_txns").count()
    for label in (0, 1, None):
        assert is_within_tolerance(
            counts[label, "test"], (counts[label, "test"] + counts[label, "train"]) / 5
        )


def test_balancing_and_splitting_are_independent_in_both_orders(spark):
    df = create_labelled_df(spark, 3_000, 60_000, others=100)

    balance_first = count_by_class_and_split(Sampler().balance_then_split(df))
    assert balance_first.total() == 63_000 and balance_first[1, "dropped"] == 0
    assert is_within_tolerance(balance_first[0, "test"], 600) and is_within_tolerance(
        balance_first[0, "train"], 2_400
    )

    split_first = count_by_class_and_split(Sampler().split_then_balance(df))
    assert split_first.total() == 63_000 and split_first[1, "dropped"] == 0
    assert is_within_tolerance(split_first[0, "test"], 12_000) and is_within_tolerance(
        split_first[0, "train"], split_first[1, "train"]
    )


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, seed: Sampler(seed=seed).undersample(df),
        lambda df, seed: Sampler(seed=seed).split_then_balance(df),
        lambda df, seed: df.withColumn("fold", Sampler(seed=seed).fold_no(5)),
        lambda df, seed: synthetic.generate_labelled_payments(df, seed=seed),
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, choose):
    df = create_labelled_df(spark, 100, 900)
    baseline = sorted(to_tuples(choose(df, 42)))
    assert (
        sorted(to_tuples(choose(df.repartition(7, F.col("txn_id") % 11), 42)))
        == baseline
    )
    assert sorted(to_tuples(choose(df, 43))) != baseline


def test_fraction_outside_0_to_1_is_rejected(spark):
    with pytest.raises(ValueError, match="share"):
        Sampler().in_sample(1.5)
    with pytest.raises(ValueError, match="share"):
        synthetic.label_exact_fraction(create_labelled_df(spark, 1, 1), -0.1)


@pytest.mark.parametrize(
    ("size", "share", "marked"),
    [
        (0, 0.5, 0),
        (49, 0.02, 0),
        (50, 0.02, 1),
        (100, 0.29, 29),
        (7, 1, 7),
        (30_001, 0.015, 450),
    ],
)
def test_exact_fraction_labels_expected_row_count(spark, size, share, marked):
    labelled_df = synthetic.label_exact_fraction(
        create_labelled_df(spark, 0, size), share
    )
    counts = count_classes(labelled_df)
    assert (counts.fraud_rows, counts.total) == (marked, size)


def test_exact_fraction_labels_same_rows_regardless_of_pass_count(spark, monkeypatch):
    df = spark.range(20_000).select(F.concat(F.lit("key-"), "id").alias("txn_id"))
    single_pass_df = synthetic.label_exact_fraction(df, 0.3)
    monkeypatch.setattr(synthetic, "BITS_PER_PASS", 3)
    monkeypatch.setattr(synthetic, "MAX_SORTED_DRAWS", 10)
    assert_same_rows(synthetic.label_exact_fraction(df, 0.3), single_pass_df)


def test_exact_fraction_labels_are_uniform_across_ids(spark, tables):
    labels = np.array(sorted(to_tuples(preparation.label_exact_share(spark, tables))))[
        :, 1
    ]
    assert labels.sum() == len(labels) // 50
    assert all(
        is_within_tolerance(decile.sum(), len(decile) / 50)
        for decile in np.array_split(labels, 10)
    )


def test_pattern_injection_changes_only_fraud_and_preserves_missing_values(spark):
    rows = [
        make_transaction(1, class_label=1, amount=5.0),
        make_transaction(2, class_label=1, v1=None, v2=NAN, v3=INF, amount=None),
        make_transaction(3, class_label=None, amount=5.0),
    ]
    injected_df = synthetic.inject_fraud_pattern(
        create_df(spark, rows, schemas.TRANSACTION_SCHEMA)
    )
    original_amount = F.col("amount") - F.col("added_amount")
    assert_same_rows(
        injected_df.select(
            "txn_id",
            "v1",
            "v2",
            "v3",
            "v4",
            original_amount,
            F.col("added_amount") >= 100,
        ),
        [
            (1, -5.0, 4.0, -6.0, 0.0, 5.0, True),
            (2, None, NAN, INF, 0.0, None, True),
            (3, 0.0, 0.0, 0.0, 0.0, 5.0, False),
        ],
    )


def test_injected_amounts_are_uniform(spark):
    fraud_df = synthetic.generate_features(create_labelled_df(spark, 9_000, 0))
    added_amounts = (
        synthetic.inject_fraud_pattern(fraud_df).select("added_amount").toPandas()
    )
    counts, _ = np.histogram(added_amounts, bins=range(100, 1001, 100))
    assert counts.sum() == 9_000 and all(
        is_within_tolerance(count, 1_000) for count in counts
    )


def test_generated_dataset_has_expected_distributions(spark, tmp_path):
    output_dir = tmp_path / "dataset"
    payments_df = generate_dataset(spark, 20_000, str(output_dir))
    payments_pdf = payments_df.toPandas()
    valid_pdf = payments_pdf[payments_pdf.class_label == 0]
    fraud_pdf = payments_pdf[payments_pdf.class_label == 1]
    features_pdf = valid_pdf[list(schemas.PCA_FEATURES)]
    tolerance = 4.5 / math.sqrt(len(valid_pdf))

    assert len(fraud_pdf) == 300 and len(valid_pdf) == 19_700
    assert (features_pdf.mean().abs() < tolerance).all()
    assert ((features_pdf.std() - 1).abs() < tolerance).all()
    assert np.abs(np.corrcoef(features_pdf.T) - np.eye(28)).max() < tolerance
    assert np.log(valid_pdf.amount).agg(["mean", "std"]).tolist() == pytest.approx(
        [2, 1.5], abs=0.05
    )
    assert payments_pdf.time_s.isin(range(172_800)).all()
    assert payments_pdf.time_s.mean() == pytest.approx(86_400, rel=0.02)
    assert fraud_pdf[["v1", "v2", "v3", "v4"]].mean().tolist() == pytest.approx(
        [-5, 4, -6, 0], abs=0.3
    )

    assert next(output_dir.glob("part-*")).read_text().startswith(HEADER + "\n")
    assert (
        read_payments_csv(spark, str(output_dir))
        .exceptAll(payments_df.drop("txn_id"))
        .isEmpty()
    )
