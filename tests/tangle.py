"""Generate randomized synthetic tables with deliberately malformed data.

Values are drawn from small pools so that policy numbers, match keys, dates and parent IDs collide frequently.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests import brute_force, samples
from tests.samples import FEED_NAMES

STATUSES = [
    *[samples.ACTIVE, samples.PENDING] * 3,
    *(
        samples.DECLINED,
        samples.WITHDRAWN,
        samples.TERMINATED,
        samples.DECEASED,
        samples.REPLACED,
        "replaced",
        None,
    ),
]
SURNAMES = [
    "DE SAMPLE",
    "De Sample",
    "ÖRNLUND",
    "ORNLUND",
    "O'TEST, JR",
    "SAMPLES",
    "SIMPLE",
    "A_B",
    'Q"T',
    "X&Y",
]
DAYS = [
    date(1950, 3, 7),
    date(1948, 11, 23),
    date(2021, 2, 1),
    date(2023, 12, 15),
    date(2024, 2, 1),
    date(2024, 2, 9),
]
FILE_DAYS = [
    date(2023, 12, 18),
    date(2023, 12, 25),
    date(2024, 1, 1),
    date(2024, 1, 8),
    date(2024, 1, 15),
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    data = {
        "carriers": _carriers(),
        "code_maps": samples.CODE_MAPS,
        **_generate_archive(rng),
    }
    delivered_rows = [
        row
        for file in brute_force.deliveries(data)
        for row in brute_force.stage_file(data, file)
    ]
    keys_by_feed = {
        feed: [row["identity_key"] for row in delivered_rows if row["feed"] == feed]
        for feed in FEED_NAMES
    }
    data |= {
        "policies": _generate_policies(rng, keys_by_feed),
        "staged_rows": [
            row
            for feed in FEED_NAMES
            for row in _generate_staged_rows(rng, feed, keys_by_feed[feed])
        ]
        + samples.make_staged_rows("Other", [("N1", "K", "Active")] * 2),
        "review_cases": _generate_cases(rng),
        "crm_records": _generate_crm_records(rng),
        "tasks": _generate_tasks(rng),
        **_generate_opportunities(rng),
        "rate_responses": _generate_responses(rng),
    }
    return data | {
        "policy_export": _generate_export(
            rng, data["policies"], _generate_policies(rng, keys_by_feed)
        ),
        "next_staged_rows": [
            row
            for feed in FEED_NAMES
            for row in _generate_staged_rows(rng, feed, keys_by_feed[feed])
        ],
        "landing_files": _generate_landing_files(rng),
    }


def _generate_export(
    rng: Random, policies: list[dict], other_policies: list[dict]
) -> list[dict]:
    """Simulate a CRM policy export with random manual deletes, inserts and field updates."""
    edited_policies = [
        policy
        | {
            field: value
            for field, value in other.items()
            if field != "policy_id" and rng.random() < 0.15
        }
        for policy, other in zip(policies, other_policies, strict=False)
        if rng.random() < 0.95
    ]
    return edited_policies + [
        other | {"policy_id": i}
        for i, other in enumerate(other_policies[::20], start=10**9)
    ]


def _generate_landing_files(rng: Random) -> list[dict]:
    tags = "Policy Party Person Life Coverage LifeParticipant PolNumber LastName n:Policy x".split()
    texts = [
        "",
        " t\r\n",
        "é&amp;😀",
        "<![CDATA[<Policy/>]]>",
        "<!-- <Policy> -->",
        "<?p </x>?>",
    ]

    def generate_element(depth: int) -> str:
        tag = rng.choice(tags)
        attributes = rng.choice(["", " id='p'", ' PartyID="p"', ' note="/>"', "\n"])
        body = "".join(
            (
                generate_element(depth - 1)
                if depth and rng.random() < 0.7
                else rng.choice(texts)
            )
            for _ in range(3)
        )
        return (
            f"<{tag}{attributes}>{body}</{tag} >"
            if rng.random() < 0.9
            else f"<{tag}{attributes}/>"
        )

    def generate_xml() -> str:
        records = "".join(_generate_file_lines(rng, "Moorland")[:2])
        root = f'<Feed xmlns="urn:a" xmlns:n="urn:n">{generate_element(3)} {generate_element(2)}{records}</Feed>'
        prolog = rng.choice(
            [
                "",
                "",
                "\ufeff",
                '<?xml version="1.0" encoding="latin-1"?>\n',
                "<!DOCTYPE Feed>",
            ]
        )
        return prolog + rng.choice([root] * 6 + [root[:-3], root * 2])

    def generate_text() -> str:
        return "".join(
            rng.choices(
                ["\ufeff", "a,b ", "\n", "\r", "\r\n", "\x0b\u2028"], k=rng.randrange(8)
            )
        )

    files = [(feed, generate_text()) for feed in [*FEED_NAMES, "Other"] * 8] + [
        ("Moorland", generate_xml()) for _ in range(60)
    ]
    files += [
        ("Alder", None),
        ("Moorland", None),
        ("Moorland", "<Policy><PolNumber>1</PolNumber></Policy>"),
    ]
    return [
        {
            "file_id": file_id,
            "file_path": f"{feed}/{file_id % 7}",
            "feed": feed,
            "content": content,
        }
        for file_id, (feed, content) in enumerate(files)
    ]


def _maybe_corrupt(rng: Random, value, *edge_cases):
    """Return the value 90% of the time, otherwise one of the edge cases or None."""
    return value if rng.random() < 0.9 else rng.choice([*edge_cases, None])


def _generate_policy_number(rng: Random, feed: str) -> str | None:
    n = rng.randrange(70)
    number = (
        f"{n:09d}-1"
        if feed == "Upland"
        else rng.choice(["N", "N", "MOON"] if feed == "Moorland" else "N") + str(n)
    )
    return _maybe_corrupt(
        rng,
        number,
        "Unknown",
        "unknown",
        "Unknown ",
        "TBD",
        number.lower(),
        f"MOO{number}",
        "MOOunknown",
    )


def _generate_raw_status(rng: Random, feed: str) -> str | None:
    if feed == "Hazel":
        term_date = rng.choice(["12/31/9999", "12/31/9999", "6/30/2023", "01/05/2024"])
        return _maybe_corrupt(rng, term_date, "2/30/2023", " 1/1/2024", "1/1/0001")
    code = rng.choice(list(samples.STATUS_CODES[feed]))
    return _maybe_corrupt(
        rng, rng.choice([code, code.upper()]) if feed == "Moorland" else code, "X"
    )


def _carriers() -> list[dict]:
    cursors = {
        feed: samples.delivery_path(feed, FILE_DAYS[0])
        for feed in ("Alder", "Hazel", "Moorland")
    }
    return samples.make_carriers(**cursors) + [
        {
            "carrier_id": 70,
            "carrier_name": "Hazel",
            "last_file": samples.delivery_path("Hazel", date(2023, 12, 26)),
        },
        {"carrier_id": 71, "carrier_name": None, "parent_id": 70},
        {
            "carrier_id": 72,
            "carrier_name": "Grandchild",
            "parent_id": samples.ISSUERS["Alder"],
        },
        {"carrier_id": 73, "carrier_name": "Orphan", "parent_id": 999},
    ]


def _generate_archive(rng: Random) -> dict[str, list[dict]]:
    files = {
        samples.delivery_path(feed, day): _generate_file_lines(rng, feed)
        for feed in FEED_NAMES
        for day in FILE_DAYS
    }
    files[samples.delivery_path("Upland", FILE_DAYS[2])] = []
    files[samples.delivery_path("Hazel", date(2023, 11, 1))] = ['UMID,"Member', "N1,A"]
    files |= {
        "Alder/Larkfen_Commissions.txt": _generate_file_lines(rng, "Alder"),
        "Other/EP10.csv": _generate_file_lines(rng, "Hazel"),
    }
    notes = ["<Note>DNTS</Note>", "DNTS<", "dnts"]
    files |= {
        f"Moorland/archive_{n:03d}.xml": rng.sample(notes, n % 4) for n in range(99)
    }
    files["Moorland/übersicht 100%=*/" + "x" * 300] = _generate_file_lines(
        rng, "Moorland"
    )
    archive = samples.archive(files)
    for position, file in enumerate(archive["feed_files"]):
        file["arrived_at"] = datetime(2023, 12, 29) + timedelta(
            days=position % len(FILE_DAYS) + rng.randrange(3)
        )
    for line in archive["feed_lines"]:
        line["line_no"] = 3 * line["line_no"] + rng.randrange(3)
    archive["feed_lines"].append(
        {"file_path": "Moorland/unlisted.xml", "line_no": 1, "line": "<Policy/>"}
    )
    rng.shuffle(archive["feed_lines"])
    return archive


def _generate_file_lines(rng: Random, feed: str) -> list[str]:
    columns = rng.sample([*samples.HAZEL_HEADER.split(","), "Agent", "Zip"], 9)
    lines = []
    for _ in range(45):
        lines += _generate_record_lines(rng, feed, columns)
        bad_lines = [
            "",
            " \t",
            lines[-1],
            lines[-1][: len(lines[-1]) // 2],
            lines[-1] + ',"x',
            lines[-1] * 2,
        ]
        if rng.random() < 0.2:
            lines.append(rng.choice([*bad_lines, ",".join(columns)]))
    return [",".join(columns), *lines] if feed == "Hazel" else lines


def _generate_record_lines(rng: Random, feed: str, columns: list[str]) -> list[str]:
    number = _generate_policy_number(rng, feed)
    status = _generate_raw_status(rng, feed)
    surname = _maybe_corrupt(rng, rng.choice(SURNAMES), " A\t")
    dob = rng.choice(DAYS[:2])
    eff_date = rng.choice(DAYS[2:4])
    event_date = rng.choice(DAYS[2:])
    zip_code = _maybe_corrupt(rng, "01234", "1234", "34.0", "00000")
    dob_mmddyyyy = _maybe_corrupt(
        rng, f"{dob:%m%d%Y}", f"{dob:%m%d%Y}".lstrip("0"), "02301950"
    )
    plan = _maybe_corrupt(rng, rng.choice(list(samples.PLANS.get(feed, "-"))), "ZZ")
    if feed == "Alder":
        date_fields = {
            name: _maybe_corrupt(rng, f"{event_date:%Y%m%d}", "2023011", "20230229")
            for name in ("issued_date", "term_date")
        }
        insured = {
            "insured_last": surname,
            "insured_birth_date": dob_mmddyyyy,
            "zip": zip_code,
        }
        policy_fields = {
            "policy": number,
            "status_reason": status,
            "plan_desc": plan,
            "eff_date": f"{eff_date:%Y%m%d}",
        }
        return [samples.alder_line(**insured, **policy_fields, **date_fields)]
    if feed == "Hazel":
        fields = {
            "UMID": number,
            "Member": surname and f"{surname}, PAT",
            "DOB": _maybe_corrupt(
                rng, f"{dob.month}/{dob.day}/{dob.year}", f"{dob:%m/%d/%Y}", "3/1950"
            ),
            "Zip": zip_code,
            "Product": _maybe_corrupt(rng, plan, "CP - HMO", "Current MES", "P DP"),
            "Eff_Date": _maybe_corrupt(
                rng, f"{eff_date.month}/{eff_date.day}/{eff_date.year}"
            ),
            "Term_Date": status,
        }
        return [samples.csv_line(fields.pop(column, "extra") for column in columns)]
    if feed == "Upland":
        umid = number and _maybe_corrupt(
            rng, number.replace("-", ""), number.replace("-", "").lstrip("0")
        )
        policy_fields = {
            "umid": umid,
            "status": status,
            "product": plan,
            "eff_date": _maybe_corrupt(rng, f"{eff_date:%m%d%Y}"),
        }
        return [
            samples.upland_line(
                member=surname, dob=dob_mmddyyyy, zip=zip_code, **policy_fields
            )
        ]
    party_id = f"p{rng.randrange(150)}"
    policy_xml = samples.moorland_policy(
        _maybe_corrupt(rng, party_id, "nobody"),
        PolNumber=number,
        PolicyStatus=status,
        ProductType=rng.choice(["ACCIDENT AND HEALTH", "LIFE", None]),
        ProductCode=rng.choice(["DNTS", "X1", ""]),
        Jurisdiction=_maybe_corrupt(rng, "ZZ"),
        EffDate=_maybe_corrupt(rng, str(eff_date), "2021-2-1"),
        IssueDate=rng.choice([str(event_date), str(event_date), "2023-02-29", None]),
    )
    insured = samples.moorland_party(
        party_id,
        FirstName="PAT",
        LastName=surname,
        BirthDate=_maybe_corrupt(rng, str(dob)),
    )
    return [
        policy_xml,
        _maybe_corrupt(rng, insured, f'<Party id="{party_id}"/>') or "<Header/>",
    ]


def _generate_match_key(rng: Random, keys: list[str | None]) -> str | None:
    key = rng.choice(keys)
    return key and _maybe_corrupt(
        rng,
        key,
        key[1:],
        key.upper(),
        "Z" + key,
        key + "_more",
        key.replace("1950", "1951"),
    )


def _generate_policies(rng: Random, keys_by_feed: dict[str, list]) -> list[dict]:
    policies = []
    for policy_id in rng.sample(range(-50, 1000), 400):
        feed = rng.choice(FEED_NAMES)
        number = (
            rng.choice(["Unknown", "UNKNOWN"])
            if rng.random() < 0.3
            else _generate_policy_number(rng, feed)
        )
        row = samples.policy(
            policy_id,
            feed,
            number,
            _generate_match_key(rng, keys_by_feed[feed]),
            rng.choice(STATUSES),
        )
        row["identity_key" if feed == "Moorland" else "identity_key_alt"] = (
            _maybe_corrupt(rng, None, "K")
        )
        row["carrier_id"] = _maybe_corrupt(
            rng, row["carrier_id"], row["carrier_id"] - 1, 51, 71, 72, 73, 998
        )
        row["days_in_force"] = rng.choice(
            [-5.0, 0.0, 89.9, 90.0, 400.0, None, float("nan"), float("inf")]
        )
        row["synced"] = rng.random() < 0.5
        for column in ("approval_date", "withdrawn_date", "termination_date"):
            row[column] = rng.choice([None, rng.choice(DAYS)])
        policies.append(row)
    return policies


def _generate_staged_rows(rng: Random, feed: str, keys: list) -> list[dict]:
    dates = [None, *DAYS[2:], date(9999, 12, 31)]
    rows = [
        (
            _generate_policy_number(rng, feed),
            _generate_match_key(rng, keys),
            _generate_raw_status(rng, feed),
            rng.choice(dates),
            rng.choice(dates),
        )
        for _ in range(70)
    ]
    return samples.make_staged_rows(feed, rows + rng.sample(rows, 5))


def _generate_cases(rng: Random) -> list[dict]:
    def generate_text() -> str | None:
        templates = ["{}", "({}).", "ref-{}", "é{}é", '"policy": "{}"', "{}\n"]
        return _maybe_corrupt(
            rng,
            " ".join(
                rng.choice(templates).format(
                    _generate_policy_number(rng, rng.choice(FEED_NAMES))
                )
                for _ in range(2)
            ),
        )

    return [
        {
            "case_id": case_id,
            "owner_id": 1,
            "status": rng.choice(["New", "Closed", "closed", None]),
            "origin": _maybe_corrupt(rng, None, "N3"),
            "reason": _maybe_corrupt(rng, "Policy not found", "Billing"),
            "subject": generate_text(),
            "description": generate_text(),
        }
        for case_id in range(20)
    ]


def _generate_crm_records(rng: Random) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "kind": rng.choice(
                ["Account", "Account", "account", "User", "Group", "RecordType"]
            ),
            "record_name": rng.choice(
                ["Carrier Case Review", "Policy Case", "Pat Sample", None]
            ),
            "active": rng.choice(["Yes", "YES", "Yes ", "No", None]),
        }
        for record_id in range(60)
    ]


def _generate_tasks(rng: Random) -> list[dict]:
    return [
        {
            "task_id": task_id * 2**50,
            "parent_id": _maybe_corrupt(rng, rng.choice([1, rng.randrange(70)])),
            "task_type": rng.choice(
                [
                    "Call",
                    "CALL",
                    "Call ",
                    "email",
                    "Meeting",
                    "Other",
                    "Task",
                    "Demo",
                    "",
                    None,
                ]
            ),
            "status": rng.choice(["Complete", "COMPLETE", "Completed", None]),
            "subject": _maybe_corrupt(rng, "Follow up"),
            "description": _maybe_corrupt(rng, "Left a message", "long " * 5000),
            "activity_date": _maybe_corrupt(rng, rng.choice(DAYS[2:])),
            "owner_id": rng.randrange(70),
            "contact_id": _maybe_corrupt(rng, rng.randrange(70)),
        }
        for task_id in rng.sample(range(-500, 500), 500)
    ]


def _generate_opportunities(rng: Random) -> dict[str, list[dict]]:
    def generate_insurance_lines() -> str | None:
        return rng.choice(
            ["Life", "Life;Life", "life", "Healthcare;Dental", "Vision, Life", "", None]
        )

    rows = [
        {
            "opportunity_id": i,
            "parent_id": rng.choice(
                [i - 1] * 6 + [i, None, rng.randrange(260), rng.randrange(260)]
            ),
            "insurance_lines": generate_insurance_lines(),
            "insurance_line": rng.choice(["Life", "Health", "life", None]),
        }
        for i in range(200)
    ]
    events = [
        {
            "event_id": event_id,
            "event_time": datetime(2024, 1, 1 + rng.randrange(30)),
            "event_type": rng.choice(["insert"] * 6 + ["delete", "update"]),
            "opportunity_id": rng.randrange(150, 260),
            "parent_id": rng.choice([None, rng.randrange(260)]),
            "insurance_lines": generate_insurance_lines(),
        }
        for event_id in rng.sample(range(1000), 120)
    ]
    return {
        "opportunities": rows,
        "opportunity_events": events + rng.sample(events, 15),
    }


def _generate_responses(rng: Random) -> list[dict]:
    def generate_json_object(keys: list[str], value_factory) -> str:
        return (
            "{"
            + ", ".join(f'"{key}": {value_factory()}' for key in rng.sample(keys, 3))
            + "}"
        )

    def generate_quotes() -> str:
        rates = ["1", "1.5", "1.50", "0.12345678905", "2e-3", "null"]
        return generate_json_object(
            ["USD", "CAD", "cad", "EUR"], lambda: rng.choice(rates)
        )

    responses = []
    for response_id in range(60):
        rates_by_date = generate_json_object(
            [
                "2017-12-31",
                "2018-01-01",
                "2019-06-01",
                "2018-02-30",
                "2018-1-5",
                "latest",
            ],
            generate_quotes,
        )
        base_currency = rng.choice(['"USD"', '"USD"', '"usd"', "null"])
        body = (
            f'{{"rates": {rates_by_date}, "note": [1, {{}}], "base": {base_currency}}}'
        )
        malformed_bodies = [
            body[:-1],
            body + "}",
            body + " x",
            body.replace('"', "'"),
            "",
            None,
        ]
        responses.append(
            {
                "response_id": response_id,
                "fetched_at": datetime(2024, 1, 1 + rng.randrange(3)),
                "status_code": rng.choice([200] * 6 + [206, 500]),
                "body": rng.choice([body] * 10 + malformed_bodies),
            }
        )
    return responses
