"""CLI tests on CSV files with string IDs. The logs are synthetic, with large amounts labeled as fraud."""

import csv
import gzip
import json
import random
from datetime import datetime, timedelta

import pytest

from remitwatch.cli import main


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    rng = random.Random(2)
    event_times = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(500)]
    transfers = [",EventTime,UserID,RecipientID,Amount,Currency,IsFraud"]
    for index, event_time in enumerate(event_times):
        amount = rng.randrange(1000)
        transfers.append(
            f"{index},{event_time},u{index % 9},u{index % 13},{amount},USD,{int(amount > 700)}"
        )
    payments = ["UserID,EventTime,MerchantID,Amount,Country,TransactionSuccessful"]
    payments += [
        f"u{index % 11},{event_time},shop,5.5,DE,True"
        for index, event_time in enumerate(event_times)
    ]
    (tmp_path / "transfers.csv").write_text(
        "\n".join([*transfers, "500,NA,u1,u2,1,USD,0"])
    )
    (tmp_path / "payments.csv.gz").write_bytes(
        gzip.compress("\n".join(payments).encode())
    )
    paths = {
        "transfers": "transfers.csv",
        "payments": "payments.csv.gz",
        "model-dir": "models",
        "work-dir": "work",
    }
    return [f"--{option}={tmp_path / name}" for option, name in paths.items()] + [
        "--text-ids"
    ]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> dict:
        main(args)
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_train_then_evaluate_then_score(run, inputs, tmp_path):
    train_args = ["train", *inputs, "--trees=2"]
    assert list(run(*train_args, "--until=features")) == ["validate", "features"]
    assert run(*train_args, "--stage=fit")["fit"]["row_count"] == 320
    metrics = run(*train_args, "--resume")["evaluate"]
    assert metrics["row_count"] == 50 and metrics["roc_auc"] > 0.95

    eval_result = run(*inputs, f"--report={tmp_path}/again.json")
    assert eval_result == {"test_start": "2024-01-19T18:00:00", **metrics}
    assert json.loads((tmp_path / "again.json").read_text()) == json.loads(
        (tmp_path / "work/metrics.json").read_text()
    )

    (tmp_path / "new.csv").write_text(
        "Unnamed: 0,Amount,Note,EventTime,UserID,RecipientID,Currency,Channel\n"
        '0,990,"big, odd",2024-02-01 10:00:00,stranger,u2,XTS,app\n'
        '1,3,stray,2024-02-01 09:00:00,u1,u2,US"D,web\n'
        '2,3,"small\nchange",2024-02-01 09:00:00,u1,u2,USD,web\n'
    )
    score_result = run(
        "score",
        *inputs,
        f"--batch={tmp_path}/new.csv",
        f"--output={tmp_path}/predictions",
    )
    assert score_result["predict"] == {"scored_rows": 2, "alerts": 1}
    parts = sorted((tmp_path / "predictions").glob("*.csv"))
    rows = [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]
    assert (
        ",".join(rows[0])
        == "EventTime,UserID,RecipientID,Amount,Currency,Note,Channel,fraud_score,is_fraud_pred"
    )
    assert [(row["Note"], row["is_fraud_pred"]) for row in rows] == [
        ("big, odd", "1"),
        ("small\nchange", "0"),
    ]


def test_extra_input_is_used_in_training_saved_and_required_for_scoring(
    run, inputs, tmp_path
):
    rng, (header, *lines) = (
        random.Random(4),
        (tmp_path / "transfers.csv").read_text().splitlines(),
    )
    labels = [rng.randrange(2) for _ in lines]
    lines = [
        f"{line[:-1]}{label},{5 * label + rng.random()},{label}"
        for line, label in zip(lines, labels)
    ]
    lines = [f"{header},risk,leak", *lines, "0,2024-01-01,a,b,1,USD,0,high,0"]
    (tmp_path / "transfers.csv").write_text("\n".join(lines))
    metrics = run(
        "train", *inputs, "--trees=2", "--leaf-rows=5", "--extra-inputs", "risk"
    )["evaluate"]
    assert metrics["roc_auc"] > 0.95 and run(*inputs)["roc_auc"] == metrics["roc_auc"]
    metadata = json.loads(
        next(tmp_path.glob("models/*/versions/*/about.json")).read_text()
    )
    assert (
        metadata["inputs"][30:] == ["risk"]
        and metadata["settings"]["least_leaf_rows"] == 5
    )

    score_args = [
        "score",
        *inputs,
        f"--batch={tmp_path}/new.dat",
        f"--output={tmp_path}/predictions",
        "--per-file",
    ]
    columns = "EventTime,UserID,RecipientID,Amount,Currency"
    transfer = "2024-02-01,u1,u2,3,USD"
    (tmp_path / "new.dat").write_text(f"{columns}\n{transfer}")
    with pytest.raises(SystemExit, match="lacks the columns .*risk"):
        run(*score_args)
    (tmp_path / "new.dat").write_text(
        f"{columns},risk\n{transfer},5.5\n{transfer},0.5\n{transfer},inf"
    )
    assert run(*score_args)["predict"] == {"scored_rows": 2, "alerts": 1}
    (part,) = tmp_path.glob("predictions/file=new.dat-*/*/part-*")
    exported = csv.DictReader(part.read_text().splitlines())
    assert [(row["risk"], row["is_fraud_pred"]) for row in exported] == [
        ("5.5", "1"),
        ("0.5", "0"),
    ]


@pytest.mark.parametrize("name", ["IsFraud", "hour", "a.b"])
def test_rejects_reserved_or_invalid_extra_input_name(run, inputs, name):
    with pytest.raises(SystemExit, match="cannot be an extra input"):
        run("train", *inputs, "--extra-inputs", name)


def test_evaluating_without_a_model_fails_clearly(run, inputs):
    with pytest.raises(SystemExit, match="No model is saved"):
        run(*inputs)


def test_strict_mode_fails_at_first_stage(run, inputs):
    with pytest.raises(SystemExit, match="defect in line 502"):
        run("train", *inputs, "--strict")


def test_runs_job_by_name_with_options(run, spark, small_dir, tmp_path):
    run(
        "job",
        "best_threshold",
        f"--data-dir={small_dir}",
        f"--output={tmp_path}/best",
        "--set",
        "recall_floor=1.0",
    )
    assert {row.recall for row in spark.read.parquet(f"{tmp_path}/best").collect()} == {
        1.0
    }


def test_job_accepts_json_settings_and_rejects_unknown_options(
    run, spark, small_dir, tmp_path
):
    job_args = [
        "job",
        "approx_time_cut_points",
        f"--data-dir={small_dir}",
        f"--output={tmp_path}/cuts",
    ]
    run(*job_args, "--set", 'split={"train_share": 0.5}')
    assert {
        row.target_share for row in spark.read.parquet(f"{tmp_path}/cuts").collect()
    } == {0.5, 0.75}
    with pytest.raises(SystemExit, match="has the options"):
        run(*job_args, "--set", "share=0.5")
