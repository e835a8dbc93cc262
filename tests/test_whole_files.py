"""Tests for the landing file jobs, using Python's namespace-aware XML parser as the reference."""

import re
import tracemalloc
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa

from feedmend.feeds import MOORLAND
from feedmend.feeds.moorland import PERSON_PATHS, POLICY_PATHS
from feedmend.plans import landing
from feedmend.plans.inbox import ImportedInbox
from feedmend.sources.xml_documents import (
    bounded_batches,
    is_valid_document,
    read_elements,
)
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.samples import ACTIVE, DECLINED, FEED_NAMES, PENDING
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    collect_sorted_tuples,
)
from tests.test_daily_cycle import NEXT_WEEK, run_with_commit_failure


def get_file_text(file) -> str:
    return (file["content"] or "").removeprefix("\ufeff")


def parse_xml_document(file) -> ElementTree.Element | None:
    root = brute_force.parse_xml_line(get_file_text(file))
    prolog = re.sub(r"(?s)<!--.*?-->|<\?.*?\?>", "", get_file_text(file)).lstrip()
    if root is None or prolog.startswith(("<!DOCTYPE", "\ufeff")):
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def value(element, path):
    for step in path.split("/"):
        if element is None or step.startswith("@"):
            return None if element is None else element.get(step[1:]) or None
        element = next(
            (node for node in element.iter(step) if node is not element), None
        )
    return None if element is None or len(element) else element.text or None


def test_import_archives_lines_and_elements_verbatim_and_is_idempotent(
    spark, data_dir, warehouse
):
    files = [
        file
        for file in read_tables(data_dir)["landing_files"]
        if file["feed"] in FEED_NAMES
    ]
    archived_rows = collect_dicts(
        landing.import_landing_files(spark, data_dir, warehouse).orderBy("line_no")
    )
    rows_by_file_id = brute_force.group_by(archived_rows, "file_id")
    unreadable_files = []
    for file in files:
        rows, text = rows_by_file_id.pop(file["file_id"], []), get_file_text(file)
        actual = [(row["kind"], row["line"]) for row in rows]
        assert [row["line_no"] for row in rows] == list(range(1, len(rows) + 1))
        if file["feed"] != "Moorland" or not text:
            assert actual == [
                ("line", line.decode()) for line in text.encode().splitlines()
            ]
        elif (root := parse_xml_document(file)) is None:
            assert actual == [("unreadable", text)]
            unreadable_files.append(file | {"content": text})
        else:
            assert all(kind == "element" and line in text for kind, line in actual)
            for child, (_, line) in zip(root, actual, strict=True):
                (reparsed,), child.tail = (
                    parse_xml_document(
                        {"content": f'<Feed xmlns:n="urn:n">{line}</Feed>'}
                    ),
                    None,
                )
                assert ElementTree.tostring(reparsed) == ElementTree.tostring(child)
    assert not rows_by_file_id

    assert_same_rows(
        landing.import_landing_files(spark, data_dir, warehouse), archived_rows
    )
    assert_same_rows(Warehouse(spark, warehouse).read("imported_files"), files)
    assert_same_rows(
        Warehouse(spark, warehouse).read("quarantined_files"), unreadable_files
    )


def test_extracts_policies_and_persons_at_any_depth(spark, data_dir, warehouse):
    expected, unreadable_files = [], []
    for file in read_tables(data_dir)["landing_files"]:
        if file["feed"] != "Moorland" or not get_file_text(file):
            continue
        if (root := parse_xml_document(file)) is None:
            unreadable_files.append(file)
            continue
        parties = {
            party.get("id"): party for party in root.iter("Party") if party.get("id")
        }
        for policy_no, policy in enumerate(root.iter("Policy"), start=1):
            fields = {
                field: value(policy, path) for field, path in POLICY_PATHS.items()
            }
            person = {
                field: value(parties.get(fields["party_id"]), path)
                for field, path in PERSON_PATHS.items()
            }
            expected.append(
                {"file_id": file["file_id"], "policy_no": policy_no, **fields, **person}
            )
    assert expected
    assert_same_rows(landing.read_xml_documents(spark, data_dir, warehouse), expected)
    assert_same_rows(
        Warehouse(spark, warehouse).read("unreadable_documents"), unreadable_files
    )


def test_large_document_peak_memory_is_bounded_by_largest_record():
    policy = samples.moorland_policy("p", PolNumber="N1", PlanName="é" * 1_000)
    contents = pa.array([f"<Feed>{f'<Holding>{policy}</Holding>' * 6_000}</Feed>"])
    count = 0

    def parse_rows(data):
        assert is_valid_document(data)
        return (
            elem.fields or {"line": elem.source(data)}
            for elem in read_elements(data, MOORLAND.layout.kinds)
        )

    tracemalloc.start()
    for _, rows in bounded_batches(contents, parse_rows):
        count += rows.count(
            {"policy_number": "N1", "plan_name": "é" * 1_000, "party_id": "p"}
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 6_000 and peak_bytes < 3 << 20 < contents.nbytes / 3


def with_records(file) -> dict:
    """Return the landing file with its parsed records added and `file_path` set to its ledger key."""
    if file["feed"] != "Moorland":
        lines = enumerate(get_file_text(file).encode().splitlines(), start=1)
        archive = {
            "feed_lines": [
                file | {"line_no": line_no, "line": line.decode()}
                for line_no, line in lines
            ]
        }
        records = brute_force.records(archive, file)
    elif (root := parse_xml_document(file)) is None:
        records = []
    else:
        parties = {
            party.get("id"): party for party in root.iter("Party") if party.get("id")
        }
        records = []
        for policy_no, policy in enumerate(root.iter("Policy"), start=1):
            party = parties.get(value(policy, POLICY_PATHS["party_id"]))
            person = {
                path.removeprefix("Person/"): value(party, path)
                for path in PERSON_PATHS.values()
            }
            fields = {path: value(policy, path) for path in POLICY_PATHS.values()}
            records.append({"line_no": policy_no, **person, **fields})
    return file | {
        "records": records,
        "file_path": f"{file['file_path']}#{file['file_id']}",
    }


def test_update_from_landing_files_matches_brute_force_and_is_idempotent(
    spark, sample_dir, warehouse
):
    tables = read_tables(sample_dir)
    sorted_files = sorted(tables["landing_files"], key=lambda file: file["file_id"])
    backlog = brute_force.backlog(tables | {"feed_files": sorted_files})
    policies, ledger = brute_force.replay_files(
        tables, map(with_records, backlog), NEXT_WEEK
    )
    assert sum(row["numbered"] for row in ledger) > 0

    assert_same_rows(
        landing.update_from_landing_files(spark, sample_dir, warehouse), policies
    )
    store = Warehouse(spark, warehouse)
    assert_same_rows(store.read("ledger"), ledger)
    report_dfs = (
        store.read(f"{feed.lower()}_exceptions").filter("policy_id IS NOT NULL")
        for feed in FEED_NAMES
    )
    exception_counts = dict(
        row
        for df in report_dfs
        for row in collect_sorted_tuples(df.groupBy("file_path").count())
    )
    assert exception_counts == {
        row["file_path"]: row["exceptions"] for row in ledger if row["exceptions"]
    }
    assert_same_rows(
        landing.update_from_landing_files(spark, sample_dir, warehouse), policies
    )
    assert Warehouse(spark, warehouse).version == store.version


def test_update_reads_nested_fields_and_restart_skips_no_files_with_same_path(
    spark, given, warehouse, monkeypatch
):
    def make_document(policy_number: str, status: str, issue_date: str) -> str:
        """Build a synthetic document with a root policy whose party and dates are deeply nested."""
        dates = samples.xml_children(EffDate="2021-02-01", IssueDate=issue_date)
        coverage = (
            f'<Life><Coverage>{dates}<LifeParticipant PartyID="p"/></Coverage></Life>'
        )
        party = samples.moorland_party("p", LastName="SAMPLE", BirthDate="1950-03-07")
        nested_policy = samples.moorland_policy(PolNumber="M1", PolicyStatus="Declined")
        root_fields = samples.xml_children(
            PolNumber=policy_number, PolicyStatus=status, Jurisdiction="ZZ"
        )
        return f"<Policy>{root_fields}{coverage}<Notes>{party}{nested_policy}</Notes></Policy>"

    contents = [
        None,
        make_document("M1", "Issued", "2023-05-05"),
        "<Feed>",
        make_document("M2", "Declined", ""),
    ]
    shared_fields = {"file_path": "Moorland/a", "feed": "Moorland"}
    files = [
        shared_fields | {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    unnumbered_policy = samples.policy(
        1, "Moorland", "Unknown", "Sample_1950-3-7_ZZ_Moorland_2021-2-1", PENDING
    )
    input_dir = given(
        **samples.make_crm_tables(
            [unnumbered_policy, samples.policy(2, "Moorland", "M2", None, PENDING)]
        ),
        landing_files=files,
    )
    monkeypatch.setattr(ImportedInbox, "files_per_batch", 2)

    run_with_commit_failure(
        "Moorland/a#3",
        lambda: landing.update_from_landing_files(spark, input_dir, warehouse),
        monkeypatch,
    )
    updated_df = landing.update_from_landing_files(spark, input_dir, warehouse)
    expected = [("M1", ACTIVE, date(2023, 5, 5)), ("M2", DECLINED, None)]
    assert (
        collect_sorted_tuples(updated_df, "policy_number", "status", "approval_date")
        == expected
    )
    store = Warehouse(spark, warehouse)
    assert collect_sorted_tuples(store.read("ledger"), "file_path", "altered") == [
        (f"Moorland/a#{i}", i % 2) for i in range(4)
    ]
    assert collect_sorted_tuples(store.read("quarantined_files"), "file_id") == [(2,)]
    # Only the later file matches on the policy number backfilled by the earlier file.
    assert collect_sorted_tuples(
        store.read("moorland_proposals"), "file_path", "policy_id"
    ) == [("Moorland/a#3", 1)]


def test_uses_first_match_in_document_order_and_last_duplicate_party(spark, given):
    # Synthetic document.
    content = """<Feed><Party id="p"><Person><LastName>EARLY</LastName></Person></Party><Holding><Policy>
        <Rider><PolNumber>R<!-- no break -->1</PolNumber></Rider><PolNumber>1</PolNumber><PlanName>a<b/></PlanName>
        <Policy><PolNumber> 2 </PolNumber><Life/></Policy>
        <Life><Coverage><LifeParticipant PartyID="p"/></Coverage></Life>
    </Policy></Holding><Policy><Life><x><Coverage><LifeParticipant PartyID='p'/></Coverage></x></Life></Policy>
    <Party id="p"><Person><Name><LastName><![CDATA[L&TE]]></LastName></Name></Person></Party></Feed>"""
    input_dir = given(
        landing_files=[
            {"file_id": 1, "file_path": "a", "feed": "Moorland", "content": content}
        ]
    )
    actual = collect_sorted_tuples(
        landing.read_xml_documents(spark, input_dir),
        "policy_no",
        "policy_number",
        "plan_name",
        "last_name",
    )
    assert actual == [
        (1, "R1", None, None),
        (2, " 2 ", None, None),
        (3, None, None, "L&TE"),
    ]


def test_reconciles_hundreds_of_landing_files_in_order_in_one_batch(
    spark, given, warehouse
):
    def make_document(policy_number: str, status: str) -> str:
        """Build a synthetic single-policy document."""
        fields = samples.xml_children(
            PolNumber=policy_number,
            PolicyStatus=status,
            Jurisdiction="ZZ",
            EffDate="2021-02-01",
        )
        party = samples.moorland_party("p", LastName="SAMPLE", BirthDate="1950-03-07")
        return f'<Policy>{fields}<Life><Coverage><LifeParticipant PartyID="p"/></Coverage></Life>{party}</Policy>'

    # Each policy is declined by one file and issued by a later one, which has a lower id.
    contents = [
        make_document(f"M{i}", status)
        for status in ("Declined", "Issued")
        for i in range(300)
    ]
    files = [
        {
            "file_id": 1_000 - i,
            "file_path": f"Moorland/{i:03d}",
            "feed": "Moorland",
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    policies = [
        samples.policy(i, "Moorland", f"M{i}", None, PENDING) for i in range(300)
    ]
    updated_df = landing.update_from_landing_files(
        spark,
        given(**samples.make_crm_tables(policies), landing_files=files),
        warehouse,
    )
    assert collect_sorted_tuples(updated_df, "status") == [(ACTIVE,)] * 300
    store = Warehouse(spark, warehouse)
    expected = [
        (f"{file['file_path']}#{file['file_id']}", "Moorland", 1, 1) for file in files
    ]
    assert (
        collect_sorted_tuples(
            store.read("ledger"), "file_path", "feed", "staged", "altered"
        )
        == expected
    )
    assert list(store.parts("ledger")) == ["Moorland/599#401"]
