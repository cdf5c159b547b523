"""Edge cases missing from the sample tables, such as infinities, overflows and malformed documents.

All emails, requests and files here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime
from math import inf, nan

from fitmill.sources.tables import WINE_MEASURES

BASE_ID = 10**15
LATE_TIMESTAMP = datetime(2025, 12, 31)
TRACKING_NUMBER = "92" + "7" * 23
FEATURE_ROW_JSON = "[1, 2, 3, 4, 5, 6.5, 7e-1, 8]"


def _make_tracking_response(**activity) -> str:
    return json.dumps(
        {"trackResponse": {"shipment": [{"package": [{"activity": [activity]}]}]}}
    )


def _make_diary_entry(*meals: str | None) -> dict:
    return dict(zip(("breakfast", "lunch", "dinner", "snack"), meals))


def _assign_ids(id_col: str, rows: list[dict], **defaults) -> list[dict]:
    return [{id_col: BASE_ID + i, **defaults, **row} for i, row in enumerate(rows)]


EDGE_CASE_ROWS = {
    "patients": _assign_ids(
        "row_id",
        [
            {"row_id": -5, "pregnancies": 99, "bmi": inf, "diabetic": 7},
            {
                "bmi": -inf,
                "age": 40,
                "diabetic": 7,
                "calories": _make_diary_entry("0", "-0", "+0", "00"),
            },
            {"calories": _make_diary_entry(str(2**63 - 1), "1", "-1", "0")},
            {"calories": _make_diary_entry(str(2**63 - 1), "1", "0", "0")},
            {"calories": _make_diary_entry(str(2**63), "1", "1", "1")},
            {"calories": _make_diary_entry("\t+300\n", "0075", "-5", " 410 ")},
            {"calories": _make_diary_entry("３００", "1", "1", "1")},
            {"calories": _make_diary_entry("\x01300", "1", "1", "1")},
        ],
    ),
    "penguins": _assign_ids(
        "penguin_id",
        [
            {"penguin_id": -1, "body_mass": inf, "species": -1},
            {"body_mass": 1e9, "species": 9},
        ],
        culmen_length=40.0,
        culmen_depth=18.0,
        flipper_length=190.0,
    ),
    "wines": _assign_ids(
        "wine_id", [dict.fromkeys(WINE_MEASURES, inf), {"ash": nan}], variety=1
    ),
    "homes": _assign_ids(
        "sale_id",
        [
            {
                "town": "",
                "area": 900.0,
                "price": 1e5,
                "price_per_unit": 70.0,
                "house_age": inf,
            },
            {
                "town": "a.b `c`",
                "area": inf,
                "price_per_unit": -inf,
                "transaction_date": 2023.0,
            },
            {"town": "\U0001f3e0", "price_per_unit": 30.0, "transaction_date": 0.0},
            {"town": "Ａ", "price_per_unit": 31.0, "transaction_date": -0.0},
        ],
    ),
    "digit_images": _assign_ids(
        "image_id",
        [
            {"pixels": []},
            {"pixels": [[300] * 28] * 27 + [[-1] * 28]},
            {"pixels": [[1] * 28] * 27 + [None]},
            {"pixels": [[1] * 28] * 27 + [[1] * 27 + [None]]},
            {"pixels": [[1] * 27, [1] * 29] * 14},
        ],
        image_set="train",
    ),
    "stored_files": [
        {"path": path, "modified_at": LATE_TIMESTAMP, "content": content.encode()}
        for path, content in {
            "diabetes-data/quoted.csv": 'Note,"Age", BMI\n"two\nlines, one field"," 41 ",1e1\n',
            "diabetes-data/types.csv": "Age,BMI,Diabetic\n4.0,1,1\n4,inf,1\n4,1d,1\n4,1,3000000000",
            "diabetes-data/counts.csv": "Age,BMI\r\n\r\n1\r\n1,2,3\r\n,\r\n+7,.5\r\n",
            "diabetes-data/header only.csv": "Age,BMI",
            "diabetes-data/UPPER.CSV": "Age\n1",
            "batch-data/007/a: b%0A.csv": " 1,2 ,3,4,5,6,7,8e0\n\n",
            "batch-data/007/line\nbreak.csv": "9, 200, 90, 50, 500, 50, 2, 80",
            "batch-data/x=y: z/1.csv": "1,2,3,4,5,6,7,8",
            "batch-data/x=y: z/2.csv": "1,2,3,4,5,6,7,1e999",
            "batch-data/x=y: z/3.csv": "1,2,3,4,\n5,6,7,8",
            "batch-data/loose.csv": "1,2,3,4,5,6,7,8",
            "batch-data/too/deep/1.csv": "1,2,3,4,5,6,7,8f",
            "shapes/Circle/not an image.PnG": "text",
            "shapes/circle/photo.jpg": "",
        }.items()
    ],
    "score_requests": _assign_ids(
        "request_id",
        [
            {"body": body}
            for body in [
                f'{{"data": [{FEATURE_ROW_JSON}, {FEATURE_ROW_JSON}], "other": {{"data": 1}}}}',
                f'{{"data": [{FEATURE_ROW_JSON}]}} and more',
                f'{{"data": [{FEATURE_ROW_JSON}]',
                f'[{{"data": [{FEATURE_ROW_JSON}]}}]',
                f"{{'data': [{FEATURE_ROW_JSON}]}}",
                f'{{"data": [{FEATURE_ROW_JSON}, null]}}',
                '{"data": [[1, 2, 3, 4, 5, 6, 7, "8"]]}',
                '{"data": [[1, 2, 3, 4, 5, 6, 7, true]]}',
                '{"data": [[1, 2, 3, 4, 5, 6, 7, 1e999]]}',
                '{"data": [[1, 2, 3, 4, 5, 6, 7, "NaN"]]}',
                "",
            ]
        ],
        received_at=LATE_TIMESTAMP,
    ),
    "logged_scores": _assign_ids(
        "example_id",
        [
            {"epoch": 1, "label": 0, "scores": [0.5, 0.5]},
            {"epoch": 1, "label": 2, "scores": [0.2, 0.8, 0.0]},
            {"epoch": 1, "label": 1, "scores": [0.1, 0.2, 0.3, 0.4]},
            {"epoch": 2, "label": 0, "scores": [1.0, 0.0]},
            {"epoch": 2, "label": 1, "scores": [1.0, -0.0]},
            {"epoch": 3, "label": 0, "scores": [1.0]},
            {"epoch": 3, "label": 0, "scores": [inf, 0.0]},
            {"epoch": 3, "label": 0, "scores": [0.5, None]},
            {"epoch": 3, "label": 2, "scores": [0.5, 0.5]},
            {"epoch": 4, "label": 1, "scores": [-3.0, 7.0]},
        ],
        run_id=BASE_ID,
        split="train",
        batch=0,
    ),
    "run_metrics": [
        {
            "run_id": run_id,
            "experiment": "",
            "metric": metric,
            "step": step,
            "value": value,
        }
        | {"logged_at": LATE_TIMESTAMP}
        for run_id in (-(2**63), 1, *range(BASE_ID, BASE_ID + 9))
        for metric, step, value in [
            ("Accuracy", 5, 0.5),
            ("Accuracy", 6, inf),
            ("AUC", 1, 0.9),
        ]
    ],
    "registrations": _assign_ids(
        "record_id",
        [
            {"weights": [[nan] * 9], "tags": {"empty": "", "absent": None}},
            {"weights": [[1.0] * 8]},
            {"weights": [[], None, [None, 2.0]], "tags": {}},
            {"weights": [[1.0] * 9], "kind": "dataset"},
        ],
        kind="model",
        name="diabetes_model",
        registered_at=LATE_TIMESTAMP,
        path="somewhere",
    ),
    "mails": _assign_ids(
        "message_id",
        [
            {
                "body": f"1{TRACKING_NUMBER}01",
                "categories": [str(2**63), "007", "1\n", None, "urgent"],
            },
            {"body": f"{TRACKING_NUMBER}1", "subject": "", "categories": ["urgent"]},
            {
                "body": f"{TRACKING_NUMBER}2",
                "subject": "\U0001f4e6" * 24,
                "html_body": "<b>hi</b>",
            },
            {"body": f"{TRACKING_NUMBER}3", "categories": [None]},
            {"body": f"{TRACKING_NUMBER}4"},
            {"item_type": None},
        ],
        received_at=LATE_TIMESTAMP,
        item_type="mail",
    ),
    "parcel_status": [
        {
            "tracking_number": f"{TRACKING_NUMBER}{digit}",
            "fetched_at": LATE_TIMESTAMP,
            "response": response,
        }
        for digit, response in [
            (0, None),
            (
                0,
                _make_tracking_response(
                    date="20250309",
                    time="023000",
                    location={"address": {"city": "<A&B>"}},
                ),
            ),
            (
                1,
                _make_tracking_response(
                    date="20250229", time="240000", location={"address": {"city": ""}}
                ),
            ),
            (2, _make_tracking_response()),
            (3, _make_tracking_response(date="20250101") + "}"),
            (4, _make_tracking_response(date="20250101")[:-1]),
        ]
    ],
}
