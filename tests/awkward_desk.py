"""A small dataset of edge cases: nulls, duplicates, ties, boundary timestamps and supervisor cycles.

All of it, including the malformed text, is synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import write_dataset

ANCHOR = datetime(2018, 4, 1)
SHARED_ACCOUNT = 2**40
AGENT_IDS = [-3, *range(1, 13)]
NEW_HIRE = {
    "assignee_id": 200,
    "hired_on": date(2018, 4, 1),
    "target_low": 10.0,
    "target_high": 20.0,
}

STATUSES = (
    ["closed"] * 9
    + ["solved"] * 5
    + ["new", "open", "open", "pending", "hold", "deleted"]
)
EDGE_CASE_STATUSES = ["Closed", " solved ", "closed\t", "", None]
CHANNELS = ["email"] * 6 + ["chat"] * 4 + ["other"] * 2
EDGE_CASE_CHANNELS = [
    "",
    " chat",
    "Email",
    'web "beta"',
    "a,b",
    "чат",
    "\U0001f600",
    "\uff5e",
    "two\nlines",
    None,
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "NA",
        '"',
        '""',
        "\\",
        '\\"',
        "ends with \\",
        " outer ",
        "\t",
        "#comment",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "lone\rreturn",
        "\r",
        "\n",
        "a,b",
        '",\n"',
        "日本語 \U0001f64f",
        "log line\r\n" * 9000,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    ANCHOR,
    datetime(1970, 1, 1),
    datetime(2030, 1, 1),
    datetime(999, 6, 6),
    datetime(9999, 6, 6),
]
EDGE_CASE_DATES = [
    *("09.03.2018", "2018-02-30", "2018-3-9", "2018-03"),
    *("NaT", " 2018-03-09", "2018-03-09 00:00:00", "0000-01-01"),
]
EDGE_CASE_LINES = [
    "",
    ",,,,,,",
    ",id,created,updated,assignee_id,status,channel",
    ",id,created,updated,assignee_id,status,channel ",
    "1,2,2018-03-27,2018-03-27,1,closed",
    "1,2,2018-03-27,2018-03-27,1,closed,email,extra",
    '1,2,2018-03-27,2018-03-27,1,closed,em"ail',
    '1,2,2018-03-27,2018-03-27,1,closed,"email',
    '1,2,2018-03-27,2018-03-27,1,closed,"email"x',
    '1,2,2018-03-27,2018-03-27,1,closed, "email"',
    '"1","2","2018-03-27","2018-03-27","1.0","closed",""',
    '1,"",,2018-03-27,1,closed,""""',
    '1,2,,2018-03-27,1,"a,""b"",c","""x"""',
    '1,2,,2018-03-27,1,closed,"two\r\nlines"',
    "1,2,,2018-03-27,1,closed,back\\slash\\",
    "1,2,,2018-03-27,1,closed,email\n",
    "#1,2,,2018-03-27,1, , ",
    "1,2,,2018-03-27,1,closed,\uffffafter",
    "1,999999999999999999,,2018-03-27,007,closed,null",
    "1,1000000000000000000,,2018-03-27,1,closed,email",
    "1,-2,,2018-03-27,1,closed,email",
    "1,\u0662,,2018-03-27,1,closed,email",
    "1,2.00,,2018-02-30,1,closed,email",
    '1,"2\n",,2018-03-27,1,closed,email',
    "1,2,,2018-03-27,7.10000E+11,closed,email",
]

# Fields: developer, anchor date, lookback days, interval days, use_median, alpha, and the channel/research/debug flags.
REQUESTS = [
    ("nightly", date(2018, 4, 1), 63, 7, False, None, None, None, None),
    (None, date(2018, 4, 1), 63, 7, True, 0.05, "0", "", None),
    ("it's ${me}", date(2018, 3, 30), 60, 7, None, 0.2, "1", None, "1"),
    ("planning", date(2018, 3, 28), 28, 7, True, 0.0, "", "yes", "1"),
    ("planning", date(2018, 4, 1), 55, 1, True, 0.01, None, None, "0"),
    ("planning", date(2018, 4, 1), 15, 7, False, 0.05, "1", "1", None),
    ("planning", date(2015, 6, 7), 14, 7, False, None, "1", None, None),
    ("rejected", date(2018, 4, 1), 14, 7, False, None, None, "1", None),
    ("rejected", date(2018, 4, 1), 13, 7, False, None, "1", None, None),
    ("rejected", date(2018, 4, 1), -63, -7, False, None, None, None, None),
    ("rejected", date(2018, 4, 1), 63, 7, False, math.nan, None, None, None),
    ("rejected", date(2018, 4, 1), 63, 7, False, 1.0, "1", None, None),
    (None,) * 9,
]


def write_edge_case_dataset(folder, seed: int = 7) -> str:
    """Generate the six input tables and write them to ``folder``."""
    rng = Random(seed)
    tickets = _add_duplicates(
        rng, [_generate_ticket(rng, oldest=160, newest=-2) for _ in range(2500)]
    )
    tickets += [
        _generate_ticket(rng, 30, 0)
        | {"id": row["id"], "updated_at": row["updated_at"]}
        for row in tickets[:300]
    ]
    updates = [_generate_ticket(rng, oldest=20, newest=-30) for _ in range(700)]
    tied_rows = tickets[:150] + updates[:80]
    updates += [
        _generate_ticket(rng, 30, 0)
        | {"id": row["id"], "updated_at": row["updated_at"]}
        for row in tied_rows
    ]
    update_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), len(updates))]
    for row, update_id in zip(updates, update_ids):
        row.update(
            update_id=update_id,
            received_at=ANCHOR + timedelta(hours=rng.randrange(72, 500)),
        )
    request_columns = (
        *(
            "developer",
            "anchor_date",
            "lookback_days",
            "interval_days",
            "use_median",
            "alpha",
        ),
        *("channel_flag", "research_flag", "debug_flag"),
    )
    return write_dataset(
        folder,
        tickets=tickets,
        ticket_updates=_add_duplicates(rng, updates),
        saved_status_rows=_add_duplicates(
            rng, [_generate_saved_row(rng, i) for i in range(600)]
        ),
        saved_channel_lines=[
            {"line_id": i, "line": line}
            for i, line in enumerate(_generate_saved_lines(rng))
        ],
        agents=[
            NEW_HIRE,
            *(
                _generate_agent(rng, assignee_id)
                for assignee_id in [*AGENT_IDS[:-2], *range(100, 110)]
            ),
        ],
        run_requests=[
            {"run_id": i - 2, **dict(zip(request_columns, row))}
            for i, row in enumerate(REQUESTS)
        ],
    )


def _maybe_edge_case(rng, default, edge_cases):
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_ticket(rng, oldest, newest):
    time_of_day = rng.choice(
        [
            timedelta(),
            timedelta(days=1, microseconds=-1),
            timedelta(hours=rng.randrange(24)),
        ]
    )
    updated = ANCHOR - timedelta(days=rng.randint(newest, oldest)) + time_of_day
    return {
        "id": _maybe_edge_case(rng, 2**33 + rng.randrange(2200), [None, 0, -1]),
        "created_at": _maybe_edge_case(
            rng,
            updated - timedelta(minutes=rng.randrange(-600, 30_000)),
            [None, updated],
        ),
        "updated_at": _maybe_edge_case(rng, updated, EDGE_CASE_TIMESTAMPS),
        "assignee_id": (
            SHARED_ACCOUNT
            if rng.random() < 1 / 3
            else _maybe_edge_case(rng, rng.choice(AGENT_IDS), [None])
        ),
        "status": _maybe_edge_case(rng, rng.choice(STATUSES), EDGE_CASE_STATUSES),
        "channel": _maybe_edge_case(rng, rng.choice(CHANNELS), EDGE_CASE_CHANNELS),
        "id_project": rng.choice([None, 1, 2, 3]),
        "country": rng.choice([None, "", "na", "NA", "de", "it's", "${x}"]),
        "type": rng.choice([None, "task", "incident"]),
        "manual_category": rng.choice([None, None, "", "billing"]),
        "auto_category": rng.choice([None, "billing", "fraud"]),
        "feedback_score": rng.choice([None, "good", "bad", "Bad", "asked"]),
        "subject": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "description": _maybe_edge_case(rng, "It does not work.", EDGE_CASE_TEXTS),
        "feedback_comment": rng.choice(EDGE_CASE_TEXTS[:-1]),
    }


def _generate_saved_row(rng, row_no):
    row = _generate_ticket(rng, oldest=70, newest=-2)
    day = str((ANCHOR - timedelta(days=rng.randint(-2, 70))).date())
    created, updated = (
        _maybe_edge_case(rng, day, [None, "", f"{day}\n", *EDGE_CASE_DATES])
        for _ in range(2)
    )
    return {"row_no": row_no, "created": created, "updated": updated, **row}


def _generate_saved_lines(rng):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    columns = ("row_no", "id", "created", "updated", "assignee_id", "status", "channel")
    rows = [_generate_saved_row(rng, i) for i in range(600)]
    return _add_duplicates(
        rng,
        [",".join(format_csv_field(row[name]) for name in columns) for row in rows]
        + EDGE_CASE_LINES,
    )


def _generate_agent(rng, assignee_id):
    supervisors = {1: 2, 2: 3, 3: 1, 4: 4, 5: None, 6: 999}
    employment_dates = [
        None,
        None,
        date(2017, 1, 1),
        date(2018, 3, 31),
        date(2018, 4, 1),
        date(2018, 4, 2),
    ]
    return {
        "assignee_id": assignee_id,
        "team": rng.choice([None, "amber", "amber", "birch"]),
        "supervisor_id": supervisors.get(
            assignee_id, rng.choice([1, 4, 5, 6, assignee_id - 1])
        ),
        "utc_offset_minutes": rng.choice([None, 0, 1, -1, 330, -480, 780, 20_000]),
        "hired_on": rng.choice(employment_dates),
        "left_on": rng.choice(employment_dates),
        "target_low": rng.choice([None, math.nan, 0.0, 0.0, 2.5, 6.0, 30.0]),
        "target_high": rng.choice([None, math.nan, 0.0, 6.0, 12.0, 40.0, math.inf]),
    }
