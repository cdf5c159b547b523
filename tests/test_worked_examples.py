"""Small test cases with hand-computed expected results. All runs and emails are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import log

import pytest

from fitmill.plans import evaluation, experiments, help_desk
from tests.support import add_rows, assert_rows

START = datetime(2025, 1, 1)


def add_runs(data_dir, **runs_by_experiment: dict[int, list[float | None]]) -> str:
    """Log each run's accuracies at one-minute intervals from step 1; None skips a step."""
    rows = [
        {
            "experiment": experiment,
            "run_id": run_id,
            "metric": "Accuracy",
            "step": step,
            "value": value,
            "logged_at": START + timedelta(minutes=step),
        }
        for experiment, runs in runs_by_experiment.items()
        for run_id, values in runs.items()
        for step, value in enumerate(values, 1)
        if value is not None
    ]
    return add_rows(data_dir, "run_metrics", rows)


def test_bandit_policy_applies_tolerance_and_ignores_runs_missing_the_step(
    spark, tmp_path
):
    boundary_runs = {
        1: [0.9] * 5,
        2: [0.7 - 5e-10] * 5,
        3: [0.7 - 2e-9] * 5,
        4: [0.8] + [0.1] * 4,
    }
    runs_with_gaps = {5: [0.9] * 4 + [None, 0.1], 6: [0.5] * 6, 7: [0.1] * 4}
    data_dir = add_runs(tmp_path, margins=boundary_runs, gaps=runs_with_gaps)
    expected = [("margins", 3, 5), ("gaps", 6, 6)]
    assert_rows(experiments.bandit_early_stops(spark, data_dir), expected)


def test_median_policy_interpolates_median_and_applies_tolerance(spark, tmp_path):
    # The running averages are 0.2, 0.4, 0.6 and 0.8, but run 1's best value equals the 0.5 median.
    even_count_runs = {
        1: [0.5, 0.0, 0.0, 0.0, 0.5],
        2: [0.4] * 5,
        3: [0.6] * 5,
        4: [0.8] * 5,
    }
    accuracies = [0.5 - 2e-9, 0.5 - 5e-10, 0.5, 0.5, 0.5]
    boundary_runs = {
        run_id: [accuracy] * 5 for run_id, accuracy in enumerate(accuracies, 5)
    }
    data_dir = add_runs(tmp_path, even=even_count_runs, close=boundary_runs)
    assert_rows(
        experiments.median_early_stops(spark, data_dir),
        [("even", 2, 5), ("close", 5, 5)],
    )


def test_truncation_policy_rounds_down_and_stops_newest_of_tied_worst_runs(
    spark, tmp_path
):
    nine_runs = {run_id: [run_id / 10] * 5 for run_id in range(9)}
    ten_runs = {run_id: [0.1 if run_id < 12 else 0.5] * 5 for run_id in range(10, 20)}
    data_dir = add_runs(tmp_path, nine=nine_runs, ten=ten_runs)
    assert_rows(experiments.truncation_early_stops(spark, data_dir), [("ten", 11, 5)])


def test_early_stopping_saves_steps_but_stops_late_improving_run(spark, tmp_path):
    runs = {1: [0.8] * 8, 2: [0.7] * 6, 3: [0.1] * 7 + [0.95]}
    assert_rows(
        experiments.early_stopping_comparison(spark, add_runs(tmp_path, e=runs)),
        [
            ("bandit", "e", 3, 1, 22, 3, 0.95, 0.8),
            ("median", "e", 3, 1, 22, 3, 0.95, 0.8),
            ("truncation", "e", 3, 0, 22, 0, 0.95, 0.95),
        ],
    )


def test_run_completion_requires_finite_final_metric(spark, tmp_path):
    add_runs(tmp_path, e={1: [0.5] * 3, 2: [0.5] * 2, 3: [0.5]})
    end_time = START + timedelta(minutes=10)
    auc = {"experiment": "e", "metric": "AUC", "step": 1, "logged_at": end_time}
    auc_rows = [
        {"run_id": 1, "value": 0.9, **auc},
        {"run_id": 2, "value": float("nan"), **auc},
    ]
    overview = experiments.experiment_overview(
        spark, add_rows(tmp_path, "run_metrics", auc_rows)
    )
    assert_rows(
        overview, [("e", 3, 1, START + timedelta(minutes=1), end_time, 2 * 9 * 60)]
    )


def add_scores(data_dir, examples: list[tuple]) -> str:
    group_key = {"run_id": 1, "epoch": 1, "split": "train"}
    rows = (
        group_key | dict(zip(("batch", "label", "scores"), example))
        for example in examples
    )
    return add_rows(data_dir, "logged_scores", rows)


def test_epoch_loss_weights_partial_and_full_batches_equally(spark, tmp_path):
    full_batch = [(0, 0, [0.5, 0.5]), (0, 1, [0.5, 0.5]), (0, 1, [0.0, 1.0])]
    partial_batches = [(1, 0, [0.0, 1.0]), (1, 2, [0.5, 0.5]), (2, None, [0.5, 0.5])]
    expected_loss = (2 * log(2) / 3 - log(1e-15)) / 2
    curves = evaluation.epoch_loss_curves(
        spark, add_scores(tmp_path, full_batch + partial_batches)
    )
    assert_rows(curves, [(1, 1, "train", 4, 2, expected_loss, 0.5)])


@pytest.mark.parametrize("job", [evaluation.roc_curves, evaluation.compact_roc_curves])
def test_roc_curves_scan_scores_once_for_skewed_group(
    spark, tmp_path, thin_slices, capsys, job
):
    examples = [(0, int(i >= 100), [1 - i / 200, i / 200]) for i in range(200)]
    curve = job(spark, add_scores(tmp_path, examples))
    curve.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "FileScan" not in plan
    assert curve.filter("fpr = 0 and tpr = 1 and threshold = 0.5").count() == 1


def test_registry_record_can_be_both_latest_and_pinned(spark, tmp_path):
    def make_record(record_id: int, name: str, **fields) -> dict:
        defaults = {
            "record_id": record_id,
            "kind": "model",
            "name": name,
            "registered_at": START,
        }
        return defaults | fields

    second_version = make_record(2, "a", tags={"k": None}, properties={"k": ""})
    records = [
        second_version,
        make_record(1, "a", tags={"old": "x"}),
        make_record(3, "b", tags={}),
    ]
    entries = [("tag", "k", None), ("property", "k", "")]
    expected = [
        ("model", "a", mode, 2, *e) for mode in ("latest", "pinned") for e in entries
    ]
    listing = experiments.registry_tag_listing(
        spark, add_rows(tmp_path, "registrations", records)
    )
    assert_rows(listing, [*expected, ("model", "b", "latest", 1, None, None, None)])


def test_replies_use_latest_tracking_response_if_well_formed(spark, tmp_path):
    def make_response(status: str, **address: str) -> str:
        activity = {
            "date": "20250309",
            "time": "023000",
            "status": {"description": status},
        }
        package = {"activity": [activity | {"location": {"address": address}}]}
        return json.dumps({"trackResponse": {"shipment": [{"package": [package]}]}})

    numbers = [f"92{i:024}" for i in range(3)]
    responses = [
        (0, 0, make_response("Old")),
        (
            0,
            1,
            make_response("<Here>", city="Oak", stateProvince="OR", postalCode="97"),
        ),
        (1, 0, make_response("Sent")),
        (2, 0, make_response("Sent") + ",1] junk"),
    ]
    statuses = [
        {
            "tracking_number": numbers[i],
            "fetched_at": START + timedelta(day),
            "response": response,
        }
        for i, day, response in responses
    ]
    add_rows(tmp_path, "parcel_status", statuses)
    emails = [
        {
            "message_id": i,
            "item_type": "mail",
            "body": f"Where is {body}?",
            "html_body": "<p>?</p>",
        }
        for i, body in enumerate([*numbers, "my parcel"])
    ]
    drafts = help_desk.parcel_reply_drafts(spark, add_rows(tmp_path, "mails", emails))
    assert_rows(
        drafts.drop("tracking_number", "reply"),
        [
            (0, "with_city", "<Here>", "Oak, OR 97", "2025-03-09 02:30:00"),
            (1, "without_city", "Sent", None, None),
            (2, "not_found", None, None, None),
        ],
    )
    reply = drafts.filter("message_id = 0").first().reply
    assert "<li>Status: &lt;Here&gt;</li>" in reply and reply.endswith("</div><p>?</p>")
