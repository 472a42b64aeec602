"""Generate small test tables with many edge cases.

All data is synthetic, including the malformed files and the model replies. Values are sampled from
short lists so that ties, boundary values and corrections occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta

# The test session's time zone (New York) has a DST gap from 02:00 to 03:00 on 9 March 2025.
START = datetime(2025, 3, 8, 21, 0)
DAYS = [date(2025, 3, 8), date(2025, 3, 9), date(2025, 3, 18)]

USERS = ["u1"] * 8 + ["u2", "u3", "U3", "u10", "", "ü4", "ｕ", "\U0001f464"]
EVENT_NAMES = (
    ["page_view"] * 4
    + ["add_to_cart"] * 2
    + ["purchase_intent"] * 4
    + ["Page_View", "x"]
)
SOURCES = [
    "google",
    "bing",
    "email",
    "direct",
    "tiktok",
    "Google",
    "unlisted",
    "",
    None,
    None,
]
STATUSES = ["completed"] * 5 + ["failed"] * 3 + ["pending", "Completed"]
AMOUNTS = [10.0] * 5 + [
    10.01,
    10.02,
    59.970000000000006,
    59.97,
    0.0,
    -5.25,
    199.0,
    201.0,
]
CATEGORIES = [
    "overcount",
    "undercount",
    "attribution_gap",
    "semantic_drift",
    "causality_violation",
]
STATEMENTS = [
    "SELECT tx_id FROM fct_reconciliation",
    " select count(*) AS n from stg_client_events;",
    "SELECT nothing FROM fct_user_journey",
    "DROP TABLE fct_reconciliation",
    None,
]
UNREADABLE_BODIES = [
    None,
    "",
    "[",
    "{}",
    "null",
    "[1,]",
    "[{'a': 1}]",
    "[NaN]",
    "[] []",
    '[{"a": 1}] x',
]
ABSENT = object()


def tables(seed):
    """Generate rows for every non-static input table, plus a decision log."""
    draw = random.Random(seed)
    return {
        "client_events": _random_deliveries(
            draw, [f"a{n}" for n in range(400)], _random_event
        ),
        "server_logs": _random_deliveries(
            draw, [f"tx_{n * 7}" for n in range(250)], _random_payment
        ),
        "client_event_files": _random_files(draw, _random_event_record),
        "server_log_files": _random_files(draw, _random_payment_record),
        "audit_replies": [row for run_id in range(40) for row in _run(draw, run_id)],
        "audit_findings": [
            _random_finding(draw, finding_id) for finding_id in range(120)
        ],
        "decision_log": [
            (3, "MODEL", "joins", "Ledger first", "Every payment appears."),
            (1, "model", "guests", "Lower-case tag", None),
            (2, "AUDIT", None, None, None),
            (4, "INFRA", "joins", "Same topic again", ""),
        ],
    }


def _random_time(draw):
    minutes = 15 * draw.randrange(32) + draw.choice([0] * 9 + [9 * 24 * 60])
    return START + timedelta(
        minutes=minutes, microseconds=draw.choice([0, 0, 0, 1, -1])
    )


def _random_user(draw):
    return draw.choice(USERS) if draw.random() < 0.7 else f"v{draw.randrange(150)}"


def _random_event(draw):
    properties = ["/", "", None], SOURCES, ["p_1", "p_2", "", None], [*AMOUNTS, None]
    return (
        _random_time(draw),
        _random_user(draw),
        draw.choice(EVENT_NAMES),
        *map(draw.choice, properties),
    )


def _random_payment(draw):
    timestamp = _random_time(draw)
    ext_ids = (
        [f"a{draw.randrange(420)}"] * 4
        + [f"a{draw.randrange(12)}"] * 2
        + ["", None, None]
    )
    ext_id = None if timestamp.hour in (23, 0, 2) else draw.choice(ext_ids)
    return (
        timestamp,
        _random_user(draw),
        draw.choice(STATUSES),
        draw.choice(AMOUNTS),
        ext_id,
    )


def _random_deliveries(draw, keys, make_values):
    rows = []
    for key in keys:
        values = make_values(draw)
        for load_id in sorted(
            draw.sample([1, 2, 3, 5, 8, 9], draw.choice([1, 1, 2, 3]))
        ):
            rows += [(key, *values, load_id)] * draw.choice([1, 1, 2])
            choices = zip(values, make_values(draw))
            values = [new if draw.random() < 0.3 else old for old, new in choices]
    draw.shuffle(rows)
    return rows


def _random_object(draw, **fields):
    """Build a dict where each field is usually its first candidate, else any candidate, null or absent."""
    chosen = {
        name: (
            values[0] if draw.random() < 0.85 else draw.choice([*values, None, ABSENT])
        )
        for name, values in fields.items()
    }
    return {name: value for name, value in chosen.items() if value is not ABSENT}


def _timestamp_candidates(draw):
    valid = _random_time(draw).isoformat() + draw.choice(["Z", "", "+05:30", "-02:00"])
    return [
        valid,
        "2025-02-30T10:00:00Z",
        "2025-03-01 10:00:00",
        "2025-03-01T24:00:00",
        17,
        "",
    ]


def _amount_candidates(draw):
    return [
        draw.choice([*AMOUNTS, 7, "19.99", "-3"]),
        "1e3",
        "n/a",
        "",
        " 5",
        True,
        [1],
        {"n": 1},
    ]


def _random_event_record(draw):
    properties = _random_object(
        draw,
        url=['/é "q" {x}', {"z": 1, "a": [True, None]}],
        source=[draw.choice(SOURCES)],
        product_id=["p_1", 11, 1.5],
        value=_amount_candidates(draw),
        **{"a.b": [1], "Value": [2]},
    )
    return _random_object(
        draw,
        event_id=[f"a{draw.randrange(380, 480)}", 12, ""],
        timestamp=_timestamp_candidates(draw),
        user_id=[_random_user(draw), False],
        event_name=[draw.choice(EVENT_NAMES), ["x"]],
        properties=[properties, '{"url": "/in-a-string"}', [], 3],
        tracker=[{"user_id": "nested"}],
    )


def _random_payment_record(draw):
    return _random_object(
        draw,
        tx_id=[f"tx_{7 * draw.randrange(200, 320)}", 5],
        timestamp=_timestamp_candidates(draw),
        user_id=[_random_user(draw)],
        status=[draw.choice(STATUSES)],
        amount=_amount_candidates(draw),
        meta=[{"ext_id": f"a{draw.randrange(380, 480)}"}, {}, "a1", {"ext_id": 4}],
    )


def _random_files(draw, make_record):
    def make_body():
        non_objects = [
            None,
            "heartbeat",
            3,
            [make_record(draw)],
            json.dumps(make_record(draw)),
        ]
        elements = [make_record(draw) for _ in range(draw.randrange(20))]
        elements += draw.sample(non_objects, draw.choice([0, 0, 2]))
        draw.shuffle(elements)
        return json.dumps(
            elements, indent=draw.choice([None, 2]), ensure_ascii=draw.random() < 0.5
        )

    bodies = [make_body() for _ in range(25)] + UNREADABLE_BODIES + [" [ ] "]
    draw.shuffle(bodies)
    return [
        (file_id, draw.randrange(8, 13), body) for file_id, body in enumerate(bodies)
    ]


def _random_reply(draw, payload):
    text = json.dumps(payload, ensure_ascii=draw.random() < 0.5)
    wrapped = [
        f" {text}\n",
        f"Here:\n```json\n{text}\n```",
        f"See [1]. {text}",
        f"{text} ok",
    ]
    malformed = [
        text[:-1],
        text.replace('"', "'"),
        text[:-1] + "," + text[-1],
        "🤔" * 400,
        "42",
        None,
    ]
    return draw.choice([text] * 8 + wrapped * 2 + malformed)


def _run(draw, run_id):
    def make_finding():
        return _random_object(
            draw,
            id=["F1", 1],
            title=[draw.choice(["Gap 📉", "Drift", "{braces}"]), ["list"]],
            category=[draw.choice(CATEGORIES), 2],
            estimated_impact_usd=[draw.choice(AMOUNTS), "12.5", True],
            verification_sql=[draw.choice(STATEMENTS), 0],
        )

    def make_verdict():
        status = draw.choice(
            ["confirmed", "confirmed", "revised", "retracted", "Confirmed"]
        )
        verdict = _random_object(
            draw, status=[status, 1], explanation=["So.", 2], final_impact_usd=[3, "4"]
        )
        return verdict | draw.choice(
            [{}, {}, {"title": "Reworded", "id": 9}, {"rows": [1, 2]}]
        )

    findings = [make_finding() for _ in range(draw.randrange(8))] + draw.choice(
        [[], [], ["text"]]
    )
    payloads = [findings, *[make_verdict() for _ in range(draw.randrange(3, 8))]]
    rows = [
        (run_id, turn, _random_reply(draw, payload))
        for turn, payload in enumerate(payloads, start=1)
    ]
    return rows + draw.sample(rows, 2)


def _random_finding(draw, finding_id):
    description = f"tx_{draw.randrange(30)}, (tx_7) and tx_7; not xtx_14, tx_21a, TX_28 or tx_. étx_35é"
    return (
        finding_id,
        draw.randrange(15),
        draw.choice(["Title", None]),
        draw.choice([description, "", None]),
        draw.choice([*CATEGORIES, "Overcount", None]),
        draw.choice([*AMOUNTS, None]),
        "high",
        draw.choice(STATEMENTS),
        draw.choice(["joins", "guests", "Joins", None]),
        draw.choice([_random_user(draw), None]),
        draw.choice([*DAYS, None]),
    )
