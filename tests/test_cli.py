import pytest

from txnrisk.cli import main, get_named_queries
from txnrisk.models.store import ModelStore
from txnrisk.sources.alert_store import AlertStore


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, expected_status: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()])
            == expected_status
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path, caplog):
    run("generate --size 3000 --fraud-share 0.05 --output ~/csv")
    assert "150 fraud and 2850 valid rows" in caplog.text
    run("load ~/csv --output ~/typed")
    assert "Logistic Regression" in run("train ~/absent.csv ~/csv --output ~/model")
    report = run("report ~/model")
    assert (
        "|Accuracy|F1 Score|Precision|Recall|ROC AUC|" in report
        and "NULL" not in report
    )
    run("publish ~/csv --topic ~/topic --batch-size 1400")
    run("score --topic ~/topic --output ~/by-rule --batch-size 1400 --ingest-clock")
    assert (
        caplog.text.count(": 1400 alerts") == 2 and "3000 alerts in all" in caplog.text
    )
    run("compact ~/by-rule/alerts")
    run("score --topic ~/topic --output ~/by-forest --model ~/model/forest")
    run("replay --output ~/by-forest --model ~/model/forest")
    assert "|3000        |150        |" in run(
        "monitor ~/by-rule/alerts --output ~/monitor"
    )
    for _ in range(2):
        run("merge ~/by-forest/alerts --output ~/archive")

    alerts_df = AlertStore(spark, str(tmp_path / "archive")).read()
    assert (
        alerts_df.count()
        == spark.read.parquet(f"{tmp_path}/typed/transactions").count()
        == 3000
    )
    assert alerts_df.filter("prediction <> actual_class").count() < 30


def test_named_query_saves_result(spark, run, tables, tmp_path):
    assert "recency" in run(f"query raw_feed {tables} --save ~/feed")
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 20


def test_named_query_writes_artifacts_to_output_dir(spark, run, tables, tmp_path):
    run(f"query tune_forest {tables} --output ~/tuned")
    assert (
        ModelStore(spark, str(tmp_path / "tuned" / "forest"))
        .load()
        .classifier.getNumTrees
        >= 20
    )


@pytest.mark.parametrize(
    ("command", "status", "complaint"),
    [
        ("train ~/absent.csv --output ~/out", 1, "None of the input paths exists"),
        ("query roc_curve ~/absent", 1, "holdout_scores.parquet"),
        ("query raw_feed ~/absent --output ~/out", 1, "stores nothing of its own"),
        ("score --topic ~/topic --output ~/out --batch-size 0", 1, "must be positive"),
        ("generate --size -5 --output ~/out", 1, "must not be negative"),
        ("score --topic ~/topic --model ~/absent --output ~/out", 1, "no saved model"),
        ("score --topic ~/absent --output ~/out", 0, "Nothing has been written"),
    ],
)
def test_user_errors_are_reported_without_traceback(
    run, caplog, command, status, complaint
):
    run(command, status)
    assert complaint in caplog.text


def test_help_describes_every_named_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in get_named_queries().items()
    )
