"""Brute-force reference implementation of the parsing and reconciliation rules in plain Python.

It uses none of the library's optimizations, so it serves as a test oracle for them. Tables are lists of dicts.
"""

import csv
import re
from collections import Counter, defaultdict
from datetime import date
from xml.etree import ElementTree

from tests.samples import (
    ACTIVE,
    ALDER_FIELDS,
    DECEASED,
    FEED_NAMES,
    HAZEL_HEADER,
    PENDING,
    REPLACED,
    TERMINATED,
    TODAY,
    UPLAND_STARTS,
    WITHDRAWN,
)

UPLAND_ENDS = dict(
    zip(UPLAND_STARTS, (34, 70, 121, 153, 169, 179, 336, 876), strict=True)
)


def group_by(rows, key) -> defaultdict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def is_placeholder(number) -> bool:
    return number is not None and number.lower() == "unknown"


def is_real_number(number) -> bool:
    return number is not None and not is_placeholder(number)


def match_key(policy) -> str | None:
    return policy[
        "identity_key_alt" if policy["feed"] == "Moorland" else "identity_key"
    ]


def key_fields(feed, key) -> list[str] | None:
    parts = (key or "").split("_")
    if feed == "Moorland":
        return [*parts, ""][:6] if len(parts) in (5, 6) else None
    if feed in FEED_NAMES and len(parts) == 10:
        return [
            parts[0],
            "_".join(parts[1:4]),
            *parts[4:6],
            "_".join(parts[6:9]),
            parts[9],
        ]
    return None


def sort_key(feed, path) -> str:
    tokens = path.split("_")
    if feed == "Hazel" and len(tokens) > 2 and re.fullmatch("[0-9]{8}", tokens[2]):
        tokens[2] = tokens[2][4:] + tokens[2][:4]
    return "_".join(tokens)


def deliveries(tables) -> list[dict]:
    """Return the files that match their feed's path filter, sorted by feed and then oldest first."""
    filters = {
        "Alder": lambda path: path.endswith(".txt")
        and "Larkfen" in path
        and "Enrollment_Status" in path,
        "Hazel": lambda path: "EP10" in path,
        "Moorland": lambda path: True,
        "Upland": lambda path: path.startswith("Upland/Status_larkfen_"),
    }
    files = [
        f
        for f in tables["feed_files"]
        if f["feed"] in filters and filters[f["feed"]](f["file_path"])
    ]
    keyed_files = [
        file | {"sort_key": sort_key(file["feed"], file["file_path"])} for file in files
    ]
    return sorted(keyed_files, key=lambda file: (file["feed"], file["sort_key"]))


def backlog(tables) -> list[dict]:
    cursors = [
        (row["carrier_name"], row["last_file"])
        for row in tables["carriers"]
        if row["last_file"] is not None
    ]
    return [
        file
        for file in deliveries(tables)
        if all(
            file["sort_key"] > sort_key(feed, path)
            for feed, path in cursors
            if feed == file["feed"]
        )
    ]


def get_accepted_files(tables) -> list[dict]:
    """Return the files that a stream applies, in processing order."""
    by_feed = group_by(deliveries(tables), "feed")
    accepted = [
        file
        for file in backlog(tables)
        if all(
            file["sort_key"] > f["sort_key"]
            for f in by_feed[file["feed"]]
            if f["arrived_at"] < file["arrived_at"]
        )
    ]
    return sorted(accepted, key=lambda file: file["arrived_at"])


def parse_csv_line(line: str) -> list | None:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    if not re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
        return None
    return [value or None for value in next(csv.reader([line])) or [""]]


def parse_xml_line(line: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return None


def records(tables, file) -> list[dict]:
    """Parse the file into records in line order. Each record is a dict whose missing fields default to null."""
    lines = sorted(
        (r["line_no"], r["line"])
        for r in tables["feed_lines"]
        if r["file_path"] == file["file_path"]
    )
    parse = {
        "Alder": _parse_alder,
        "Hazel": _parse_hazel,
        "Moorland": _parse_moorland,
        "Upland": _parse_upland,
    }[file["feed"]]
    return (
        [
            defaultdict(lambda: None, fields, line_no=line_no)
            for line_no, fields in parse(lines)
        ]
        if lines
        else []
    )


def _parse_alder(lines):
    for line_no, line in lines:
        if len(values := parse_csv_line(line) or []) == len(ALDER_FIELDS):
            yield line_no, dict(zip(ALDER_FIELDS, values, strict=True))


def _parse_hazel(lines):
    header = lines[0][1]
    columns = parse_csv_line(header)
    for line_no, line in lines:
        values = parse_csv_line(line)
        if columns and values and line != header and len(values) == len(columns):
            yield line_no, {
                name: values[columns.index(name)]
                for name in HAZEL_HEADER.split(",")
                if name in columns
            }


def _parse_upland(lines):
    for line_no, line in lines:
        yield line_no, {
            name: line[UPLAND_STARTS[name] : end + 1].strip() or None
            for name, end in UPLAND_ENDS.items()
        }


def _parse_moorland(lines):
    def get_fields(element):
        children = reversed([] if element is None else element)
        return {
            child.tag: None if len(child) else child.text or None for child in children
        }

    elements = [
        (line_no, element)
        for line_no, line in lines
        if (element := parse_xml_line(line)) is not None
    ]
    persons = {
        e.get("id"): get_fields(e.find("Person"))
        for _, e in elements
        if e.tag == "Party" and e.get("id")
    }
    for line_no, element in elements:
        if element.tag == "Policy":
            insured = next(
                (
                    coverage.find("LifeParticipant")
                    for coverage in element.iterfind("Life/Coverage")
                ),
                None,
            )
            yield line_no, get_fields(element) | persons.get(
                None if insured is None else insured.get("PartyID"), {}
            )


def _parse_date(text, pattern) -> date | None:
    match = re.fullmatch(
        pattern.format(y="(?P<y>[0-9]{4})", m="(?P<m>[0-9]{2})", d="(?P<d>[0-9]{2})"),
        text or "",
    )
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def _parse_month_first_date(text):
    return _parse_date(text, "(?P<m>[0-9][0-9]?){d}{y}")


def _format_date(value, separator):
    return value and f"{value.year}{separator}{value.month}{separator}{value.day}"


def _capitalize(text):
    return text and text[0].upper() + text[1:].lower()


def _normalize_zip(text):
    return text and text.removesuffix(".0").lstrip("0")


def _build_match_key(*parts):
    return None if None in parts else "_".join(parts)


def _stage_alder(r, coverages):
    dob = _parse_month_first_date(r["insured_birth_date"])
    eff_date = _parse_date(r["eff_date"], "{y}{m}{d}")
    parts = (
        r["insured_last"],
        _format_date(dob, "_"),
        _normalize_zip(r["zip"]),
        "Alder",
        _format_date(eff_date, "_"),
    )
    dates = _parse_date(r["issued_date"], "{y}{m}{d}"), _parse_date(
        r["term_date"], "{y}{m}{d}"
    )
    return (
        True,
        r["policy"],
        r["status_reason"],
        _build_match_key(*parts, coverages.get(r["plan_desc"])),
        *dates,
    )


def _stage_hazel(r, coverages):
    def reformat_date(text):
        parts = (text or "").split("/")
        return "_".join(parts[2:] + parts[:2]) if len(parts) == 3 else None

    surname = r["Member"] and _capitalize(r["Member"].replace(" ", "").split(",")[0])
    plan = (
        r["Product"].replace(" ", "") if "HMO" in (r["Product"] or "") else r["Product"]
    )
    key = _build_match_key(
        surname,
        reformat_date(r["DOB"]),
        _normalize_zip(r["Zip"]),
        "Hazel",
        reformat_date(r["Eff_Date"]),
        coverages.get(plan),
    )
    term_date = _parse_date(r["Term_Date"], "(?P<m>[0-9][0-9]?)/(?P<d>[0-9][0-9]?)/{y}")
    return (
        r["DOB"] is not None and r["Product"] != "Current MES",
        r["UMID"],
        r["Term_Date"],
        key,
        None,
        term_date,
    )


def _stage_moorland(r, _):
    dob, eff_date = (
        _format_date(_parse_date(r[name], "{y}-{m}-{d}"), "-")
        for name in ("BirthDate", "EffDate")
    )
    parts = [_capitalize(r["LastName"]), dob, r["Jurisdiction"], "Moorland", eff_date]
    if (r["PolNumber"] or "").startswith("MOO"):
        parts.append("Rx (Part D)")
    elif r["ProductType"] == "ACCIDENT AND HEALTH":
        parts.append("Medicare Supplement")
    is_complete = None not in (r["LastName"], r["BirthDate"], r["EffDate"])
    return (
        is_complete,
        r["PolNumber"],
        r["PolicyStatus"],
        _build_match_key(*parts),
        _parse_date(r["IssueDate"], "{y}-{m}-{d}"),
        None,
    )


def _stage_upland(r, coverages):
    digits = r["umid"] and r["umid"].rjust(10, "0")
    dob, eff_date = (
        _format_date(_parse_month_first_date(r[name]), "_")
        for name in ("dob", "eff_date")
    )
    key = _build_match_key(
        _capitalize(r["member"]),
        dob,
        _normalize_zip(r["zip"]),
        "Upland",
        eff_date,
        coverages.get(r["product"]),
    )
    return (
        r["eff_date"] is not None,
        digits and f"{digits[:-1]}-{digits[-1]}",
        r["status"],
        key,
        None,
        None,
    )


def stage_file(tables, file) -> list[dict]:
    """Return one row per record, using the file's ``records`` if set. ``is_staged`` flags rows used for matching."""
    feed = file["feed"]
    convert = {
        "Alder": _stage_alder,
        "Hazel": _stage_hazel,
        "Moorland": _stage_moorland,
        "Upland": _stage_upland,
    }[feed]
    coverages = {
        m["code"]: m["mapped"]
        for m in tables["code_maps"]
        if (m["feed"], m["kind"]) == (feed, "coverage")
    }
    columns = (
        "is_staged",
        "policy_number",
        "raw_status",
        "identity_key",
        "issued_date",
        "term_date",
    )
    return [
        {"feed": feed, "file_path": file["file_path"], "line_no": record["line_no"]}
        | dict(zip(columns, convert(record, coverages), strict=True))
        for record in (file["records"] if "records" in file else records(tables, file))
    ]


def get_policies_with_feed(tables) -> list[dict]:
    carriers = {carrier["carrier_id"]: carrier for carrier in tables["carriers"]}

    def get_feed(policy):
        name = carriers.get(
            carriers.get(policy["carrier_id"], {}).get("parent_id"), {}
        ).get("carrier_name")
        return name if name in FEED_NAMES else None

    return [policy | {"feed": get_feed(policy)} for policy in tables["policies"]]


def find_matches(feed, rows, policies):
    """Yield a ``(row, policy, tier)`` tuple for every match."""
    eligible = [
        p
        for p in policies
        if p["feed"] == feed and not (feed == "Moorland" and p["status"] == REPLACED)
    ]
    by_number = group_by(
        (p for p in eligible if is_real_number(p["policy_number"])), "policy_number"
    )
    policy_counts = Counter(p["policy_number"] for p in policies)
    row_counts = Counter(row["policy_number"] for row in rows)
    ambiguous = {
        n
        for n in row_counts
        if feed in ("Hazel", "Upland") and by_number[n] and policy_counts[n] > 1
    }
    candidates = (
        p
        for p in eligible
        if is_placeholder(p["policy_number"]) or p["policy_number"] in ambiguous
    )
    by_key = group_by(
        candidates, "identity_key_alt" if feed == "Moorland" else "identity_key"
    )

    for row in rows:
        number = row["policy_number"]
        if by_number[number] and number not in ambiguous:
            yield from ((row, policy, "exact") for policy in by_number[number])
        elif number is None or (
            row_counts[number] > 1 and number not in ambiguous and feed != "Upland"
        ):
            continue
        elif feed == "Moorland" and number.startswith("MOO") and by_number[number[3:]]:
            yield from ((row, policy, "prefix") for policy in by_number[number[3:]])
        elif row["identity_key"] is not None:
            yield from (
                (row, policy, "identity") for policy in by_key[row["identity_key"]]
            )


def compute_changes(tables, rows, policies) -> list[dict]:
    changes = []
    for feed, feed_rows in group_by(
        (row for row in rows if row.get("is_staged", True)), "feed"
    ).items():
        status_map = {
            m["code"]: m
            for m in tables["code_maps"]
            if (m["feed"], m["kind"]) == (feed, "status")
        }
        candidates = []
        for row, policy, tier in find_matches(feed, feed_rows, policies):
            code = row["raw_status"]
            if mapping := status_map.get(
                code and code.lower() if feed == "Moorland" else code
            ) or status_map.get("*"):
                is_early = (
                    policy["days_in_force"] is not None and policy["days_in_force"] < 90
                )
                status = is_early and mapping["mapped_early"] or mapping["mapped"]
                candidate = {
                    "policy_id": policy["policy_id"],
                    "of": policy,
                    "tier": tier,
                    "status": status,
                }
                candidates.append(row | candidate)
        changes += filter(
            None, map(_resolve_change, group_by(candidates, "policy_id").values())
        )
    return changes


def _resolve_change(offers):
    first = min(offers, key=lambda candidate: candidate["line_no"])
    policy, feed = first["of"], first["feed"]
    current_status = (
        TERMINATED
        if policy["status"] == DECEASED and feed in ("Hazel", "Upland")
        else policy["status"]
    )
    if first["tier"] != "identity":
        needs_update = (
            len({candidate["raw_status"] for candidate in offers}) == 1
            and first["status"] != current_status
        )
    elif feed == "Upland" and is_real_number(policy["policy_number"]):
        needs_update = all(
            candidate["status"] != current_status for candidate in offers
        )
    else:
        needs_update = True
    number = first["policy_number"]
    if needs_update and policy["status"] != REPLACED:
        return first | {
            "feed_number": number,
            "policy_number": number[3:] if first["tier"] == "prefix" else number,
        }
    return None


def compute_pass_patches(tables, rows, policies, today=TODAY) -> dict[int, dict]:
    sorted_rows = sorted(rows, key=lambda row: row["line_no"])
    sources = {
        (r["feed"], r["policy_number"]): r
        for r in sorted_rows
        if r["feed"] != "Moorland" or r["issued_date"]
    }
    patches = {}
    for change in compute_changes(tables, rows, policies):
        feed, status = change["feed"], change["status"]
        if status == PENDING and change["of"]["status"] != PENDING:
            continue
        source = sources.get((feed, change["feed_number"]), {})
        patch = patches[change["policy_id"]] = {
            "policy_number": change["policy_number"],
            "synced": True,
        }
        if status != PENDING:
            patch["status"] = status
        if status == ACTIVE:
            patch["approval_date"] = (
                feed in ("Alder", "Moorland") and source.get("issued_date") or today
            )
        elif status == WITHDRAWN:
            patch["withdrawn_date"] = feed == "Hazel" and source["term_date"] or today
        elif status in (TERMINATED, DECEASED):
            patch["termination_date"] = (
                feed in ("Alder", "Hazel") and source["term_date"] or today
            )
    return patches


def run_to_fixpoint(
    tables, rows, policies, max_passes=10, today=TODAY, log=None
) -> tuple[list[dict], int, bool]:
    """Return the final policies, the number of passes run and whether the last pass still made changes.

    If given, ``log`` is extended with ``(pass, policy id, patch)`` for each patch that changes its policy.
    """
    for pass_no in range(1, max_passes + 1):
        previous, patches = policies, compute_pass_patches(
            tables, rows, policies, today
        )
        policies = [
            policy | patches.get(policy["policy_id"], {}) for policy in previous
        ]
        changed_ids = [
            new["policy_id"]
            for old, new in zip(previous, policies, strict=True)
            if old != new
        ]
        if not changed_ids:
            return policies, pass_no, False
        if log is not None:
            log += [
                (pass_no, policy_id, patches[policy_id]) for policy_id in changed_ids
            ]
    return policies, max_passes, True


def exceptions(tables, rows, policies) -> list[dict]:
    return [
        change
        for change in compute_changes(tables, rows, policies)
        if change["status"] != PENDING
    ]


def replay_files(tables, files, today=TODAY) -> tuple[list[dict], list[dict]]:
    """Apply the files in order and return the resulting policies and the ledger."""
    policies = get_policies_with_feed(tables)
    ledger = []
    for file in files:
        rows, previous = stage_file(tables, file), policies
        policies, passes, limit_reached = run_to_fixpoint(
            tables, rows, previous, today=today
        )
        versions = zip(previous, policies, strict=True)
        changes = [
            (old["policy_number"], new["policy_number"])
            for old, new in versions
            if old != new
        ]
        counts = {
            "staged": sum(row["is_staged"] for row in rows),
            "altered": len(changes),
            "numbered": sum(
                is_placeholder(old) and is_real_number(new) for old, new in changes
            ),
            "exceptions": len(exceptions(tables, rows, policies)),
        }
        ledger.append(
            file | counts | {"passes": passes, "limit_reached": limit_reached}
        )
    return policies, ledger
