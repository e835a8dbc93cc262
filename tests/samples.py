"""Builders for test input rows and feed lines. All people, numbers and files are synthetic."""

from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from feedmend.feeds.alder import FIELDS as ALDER_FIELDS

ACTIVE = "Active"
PENDING = "Pending Carrier Approval"
DECLINED = "Declined"
WITHDRAWN = "Withdrawn"
TERMINATED = "Terminated"
DECEASED = "Terminated - Deceased"
REPLACED = "Replaced"
TODAY = date(2024, 2, 1)

FEED_NAMES = ["Alder", "Hazel", "Moorland", "Upland"]
# Parent carrier name -> issuing carrier ID used on its policies. "Other" has no feed.
ISSUERS = {name: 10 * i + 1 for i, name in enumerate([*FEED_NAMES, "Other"], start=1)}

# Per feed: raw status -> (mapped, mapped_early).
STATUS_CODES = {
    "Alder": {
        "Active": (ACTIVE, None),
        "Approved": (ACTIVE, None),
        "Underwriting": (PENDING, None),
        "Decline": (DECLINED, None),
        "Lapsed": (TERMINATED, WITHDRAWN),
        "Death": (DECEASED, WITHDRAWN),
    },
    "Hazel": {"12/31/9999": (ACTIVE, None), "*": (TERMINATED, WITHDRAWN)},
    "Moorland": {
        "issued": (ACTIVE, None),
        "pending": (PENDING, None),
        "declined": (DECLINED, None),
        "canceled": (TERMINATED, WITHDRAWN),
    },
    "Upland": {
        "A": (ACTIVE, None),
        "P": (PENDING, None),
        "D": (DECLINED, None),
        "T": (TERMINATED, WITHDRAWN),
    },
}
PLANS = {
    "Alder": {"Dental Only 1000": "DVH", "Plan G": "Medicare Supplement"},
    "Hazel": {"CP-HMO": "Medicare Advantage", "PDP": "Rx (Part D)"},
    "Upland": {"MS": "Medicare Supplement"},
}
CODE_MAPS = [
    {
        "feed": feed,
        "kind": "status",
        "code": code,
        "mapped": mapped,
        "mapped_early": mapped_early,
    }
    for feed, codes in STATUS_CODES.items()
    for code, (mapped, mapped_early) in codes.items()
] + [
    {"feed": feed, "kind": "coverage", "code": code, "mapped": mapped}
    for feed, plans in PLANS.items()
    for code, mapped in plans.items()
]
IN_FORCE_RAW_STATUSES = {
    "Alder": "Active",
    "Hazel": "12/31/9999",
    "Moorland": "Issued",
    "Upland": "A",
}
TERMINATED_RAW_STATUSES = {
    "Alder": "Lapsed",
    "Hazel": "6/30/2023",
    "Moorland": "Canceled",
    "Upland": "T",
}

HAZEL_HEADER = "UMID,Member,DOB,Zip,Product,Eff_Date,Term_Date"
UPLAND_STARTS = {
    "product": 33,
    "member": 36,
    "status": 121,
    "eff_date": 146,
    "term_date": 162,
    "dob": 172,
    "zip": 332,
    "umid": 862,
}


def make_carriers(**cursors: str) -> list[dict]:
    rows = []
    for name, issuer_id in ISSUERS.items():
        rows.append(
            {
                "carrier_id": issuer_id - 1,
                "carrier_name": name,
                "last_file": cursors.get(name),
            }
        )
        rows.append(
            {
                "carrier_id": issuer_id,
                "carrier_name": f"{name} Life",
                "parent_id": issuer_id - 1,
            }
        )
    return rows


def policy(
    policy_id: int,
    feed: str,
    policy_number: str | None,
    identity_key: str | None,
    status: str | None,
    **overrides,
) -> dict:
    return {
        "policy_id": policy_id,
        "carrier_id": ISSUERS[feed],
        "policy_number": policy_number,
        "identity_key": identity_key,
        "identity_key_alt": identity_key,
        "days_in_force": 200.0,
        "status": status,
        "synced": False,
    } | overrides


def make_crm_tables(policies: list[dict]) -> dict[str, list[dict]]:
    """Return the policies together with the default carrier and code mapping tables."""
    return {"policies": policies, "carriers": make_carriers(), "code_maps": CODE_MAPS}


def make_staged_rows(feed: str, rows: list[tuple]) -> list[dict]:
    """Build staged rows in file order from ``(policy_number, identity_key, raw_status[, issued_date[, term_date]])``."""
    columns = (
        "policy_number",
        "identity_key",
        "raw_status",
        "issued_date",
        "term_date",
    )
    return [
        {"feed": feed, "line_no": i, **dict(zip(columns, row, strict=False))}
        for i, row in enumerate(rows, start=1)
    ]


def delivery_path(feed: str, file_date: date) -> str:
    return {
        "Alder": f"Alder/Larkfen_Enrollment_Status_{file_date:%Y%m%d}.txt",
        "Hazel": f"Hazel/EP10_agency_{file_date:%m%d%Y}_060000_1.csv",
        "Moorland": f"Moorland/casestatus_{file_date:%Y%m%d}.xml",
        "Upland": f"Upland/Status_larkfen_{file_date:%Y%m%d}.dat",
    }[feed]


def archive(files: dict[str, list[str]]) -> dict[str, list[dict]]:
    """Build ``feed_files`` and ``feed_lines`` rows, with arrival times in the order of ``files``."""
    return {
        "feed_files": [
            {
                "file_path": path,
                "feed": path.split("/")[0],
                "arrived_at": datetime(2024, 1, 31) + timedelta(seconds=i),
            }
            for i, path in enumerate(files)
        ],
        "feed_lines": [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }


def csv_line(values) -> str:
    texts = (value or "" for value in values)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        for text in texts
    )


def alder_line(**fields: str | None) -> str:
    return csv_line(fields.get(name) for name in ALDER_FIELDS)


def upland_line(**fields: str | None) -> str:
    line = ""
    for name, offset in UPLAND_STARTS.items():
        line = line.ljust(offset) + (fields.get(name) or "")
    return line.ljust(877)


def xml_children(**children: str | None) -> str:
    return "".join(
        f"<{tag}>{escape(text)}</{tag}>"
        for tag, text in children.items()
        if text is not None
    )


def moorland_policy(party: str | None = None, **children: str | None) -> str:
    life_xml = (
        f'<Life><Coverage><LifeParticipant PartyID="{party}"/></Coverage></Life>'
        if party
        else ""
    )
    return f"<Policy>{xml_children(**children)}{life_xml}</Policy>"


def moorland_party(party: str, **person_fields: str | None) -> str:
    return (
        f'<Party id="{party}"><Person>{xml_children(**person_fields)}</Person></Party>'
    )
