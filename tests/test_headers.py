"""Test header-based column mapping for CSV exports. All files and their errors are synthetic."""

import json
import random
import shutil

import pytest

from tests.building import HEADER, FIELD_NAMES, make_csv_line, create_df, write_tables
from tests.comparing import assert_same_rows, to_tuples
from tests.test_training import auc
from txnrisk import schemas
from txnrisk.jobs.loading import load_by_position, load_exports
from txnrisk.jobs.training import train_from_exports
from txnrisk.models.store import ModelStore
from txnrisk.operators.scoring import score_messages_with_model
from txnrisk.plans import ingest, training
from txnrisk.session import session_setting
from txnrisk.sources.csv_files import read_export_lines

FILES = {
    "mixed": [
        ' "Class" ,Note,Amount,note\r',
        '1.9," a, ""b"" ",+.5e1,\r',
        "  \r",
        '3e10,x," NaN ",y',
        "0,x,1e999,y",
        '0,"open,1,y',
        "0,1",
    ],
    "times": ["Amount,Time", "900,5", '2,"-30"\r', "900,5", ",", "Amount,Time"],
    "fraud": ['Amount,Class,"[q""]"', "5000,1,2"],
    "repeats": ["Amount,Amount", "1,2"],
    "foreign": ["a,b", "1,2"],
}


@pytest.fixture
def exports(tmp_path) -> str:
    """Write ``FILES`` to a table. IDs descend per file, so only ``line_no`` identifies headers."""
    lines = [
        (100 * file_no - line_no, name, text, line_no)
        for file_no, (name, texts) in enumerate(FILES.items(), 1)
        for line_no, text in enumerate(texts, 1)
    ]
    return write_tables(tmp_path, csv_lines=lines)


def test_each_file_is_loaded_by_its_own_header(spark, exports, tmp_path):
    loaded_df = ingest.load_csv_by_header(spark, exports, str(tmp_path / "out"))
    assert loaded_df.columns == [
        "line_id",
        "source_file",
        *schemas.PAYMENT_COLUMNS,
        "extra_fields",
    ]
    assert_same_rows(
        loaded_df.select(
            "line_id", "time_s", "v1", "amount", "class_label", "extra_fields"
        ),
        [
            (98, None, None, 5.0, 1, ['Note=a, "b"', "note="]),
            (96, None, None, None, None, ["Note=x", "note=y"]),
            (198, 5.0, None, 900.0, None, []),
            (197, -30.0, None, 2.0, None, []),
            (196, 5.0, None, 900.0, None, []),
            (195, None, None, None, None, []),
            (298, None, None, 5000.0, 1, ['[q"]=2']),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [
            ("mixed", "0,x,1e999,y", "bad_number"),
            ("mixed", '0,"open,1,y', "wrong_width"),
            ("mixed", "0,1", "wrong_width"),
            ("times", "Amount,Time", "bad_number"),
            ("repeats", "1,2", "refused_file"),
            ("foreign", "1,2", "refused_file"),
        ],
    )


def test_header_and_positional_loads_match_for_standard_files(spark, tables):
    by_header_df = ingest.load_csv_by_header(spark, tables).drop(
        "line_id", "extra_fields"
    )
    assert_same_rows(by_header_df, ingest.load_csv_transactions(spark, tables))


def test_reordered_columns_load_by_header_and_fail_by_position(spark, tmp_path):
    reordered_header = ",".join(["Amount", *FIELD_NAMES[1:-2], "Time", "Class"])
    (file := tmp_path / "a.csv").write_text(
        f"{reordered_header}\n{make_csv_line(Time='12.5', Amount='86000')}"
    )
    loaded_df = load_exports(spark, str(file), str(tmp_path / "out"))
    assert to_tuples(loaded_df.select("time_s", "amount")) == [(86_000.0, 12.5)]
    with pytest.raises(ValueError, match="must be read by header"):
        load_by_position(spark, str(file), str(tmp_path / "out"))


def test_line_ids_are_independent_of_partition_size_and_input_dir(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text("\n".join(map(str, range(1, 3_000))))
    shutil.copytree(input_dir, tmp_path / "copy")
    baseline_df = read_export_lines(spark, str(input_dir)).drop("source_file")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        assert_same_rows(
            read_export_lines(spark, f"{tmp_path}/copy").drop("source_file"),
            baseline_df,
        )
    assert baseline_df.where("line_text <> line_no").isEmpty()
    assert baseline_df.select("line_id").distinct().count() == 2 * 2_999


def test_training_uses_columns_shared_across_files(spark, tmp_path):
    rng = random.Random(4)
    (input_dir := tmp_path / "in").mkdir()
    headers = {
        "a": "risk.score,Amount,side,Class,Only",
        "b": "Class,side,Amount,risk.score",
    }
    for file_stem, header in headers.items():
        rows = [
            {"Class": int(i < 60), "risk.score": rng.gauss(5 * (i < 60))}
            for i in range(300)
        ]
        lines = [
            ",".join(str(row.get(column, rng.random())) for column in header.split(","))
            for row in rows
        ]
        (input_dir / f"{file_stem}.csv").write_text(
            "\n".join([header, *lines, "1,,1,1"])
        )
    (input_dir / "unlabelled.csv").write_text("Amount\n5")

    fitted, metrics_df = train_from_exports(
        spark, str(input_dir), str(tmp_path / "out")
    )
    assert str(fitted.counts) == "120 fraud and 480 valid rows"
    assert all(row.roc_auc > 0.97 for row in metrics_df.collect())
    assert spark.read.parquet(f"{tmp_path}/out/unusable_lines").count() == 3
    feature_mapping = json.loads(
        (tmp_path / "out/forest/version=1/features.json").read_text()
    )
    assert list(feature_mapping.values()) == ["risk.score", "Amount", "side"]
    forest = ModelStore(spark, f"{tmp_path}/out/forest").load()
    assert forest.features == list(feature_mapping)
    with pytest.raises(ValueError, match="not read from messages"):
        score_messages_with_model(create_df(spark, [], schemas.MESSAGE_SCHEMA), forest)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("Class\n1", "share no feature"), (f"{HEADER}\n{make_csv_line()}", "0 fraud")],
)
def test_training_raises_without_features_or_fraud_rows(
    spark, tmp_path, text, complaint
):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        train_from_exports(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))


def test_models_trained_on_header_columns_meet_auc_threshold(spark, tables):
    scored_pdf = training.train_on_header_columns(spark, tables).toPandas()
    assert scored_pdf.line_id.is_unique and set(scored_pdf.feature_count) == {30}
    assert set(scored_pdf[scored_pdf.side == "dropped"].class_label) == {0}
    test_pdf = scored_pdf[scored_pdf.side == "test"]
    assert auc(test_pdf.class_label, test_pdf.logistic_probability) > 0.8
    assert auc(test_pdf.class_label, test_pdf.forest_probability) > 0.8
