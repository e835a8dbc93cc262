"""Edge-case tests for file layout parsing. All lines are synthetic, and many are deliberately malformed."""

from datetime import date
from random import Random

import pytest

from feedmend.feeds import ALDER, HAZEL, MOORLAND, UPLAND
from feedmend.plans import files, staging
from feedmend.sources.archive import Archive
from feedmend.sources.delimited import HeaderedCsv, PositionalCsv
from feedmend.sources.tables import Tables
from feedmend.sources.xml_elements import XmlElements
from feedmend.storage.files import Folder
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    collect_sorted_tuples,
)


@pytest.fixture
def lines_of(spark, given):
    return lambda lines: Tables(spark, given(**samples.archive({"x/y": lines}))).read(
        "feed_lines"
    )


def collect_by_line_no(df):
    return {row.pop("line_no"): row for row in collect_dicts(df.drop("file_path"))}


@pytest.mark.parametrize(
    "layout",
    [PositionalCsv("abc"), HeaderedCsv({"a": "A", "b": "B", "c": "C"})],
    ids=type,
)
def test_csv_parsing_matches_strict_parser(lines_of, layout):
    rng = Random(3)
    random_strings = [
        "".join(rng.choices('a ,,""\\\t#é😀\0', k=rng.randrange(9)))
        for _ in range(9000)
    ]
    valid_lines = [samples.csv_line(rng.sample(random_strings, 3)) for _ in range(3000)]
    lines = [
        "A,B,C",
        *random_strings,
        *valid_lines,
        '"",,""',
        '"' + 'x""' * 20_000 + '",,',
    ]
    parsed_df = layout.parse(lines_of(lines)).filter("line_no > 1")

    fields_by_line_no = {
        i: brute_force.parse_csv_line(line) or []
        for i, line in enumerate(lines[1:], start=2)
    }
    expected = {
        i: dict(zip("abc", fields, strict=True))
        for i, fields in fields_by_line_no.items()
        if len(fields) == 3
    }
    assert collect_by_line_no(layout.records(parsed_df)) == expected
    assert (
        collect_by_line_no(layout.faults(parsed_df)).keys()
        == fields_by_line_no.keys() - expected.keys()
    )


def test_csv_header_determines_field_positions(lines_of):
    layout = HeaderedCsv({"a": "A", "b": "B", "c": "C"})
    parsed_df = layout.parse(
        lines_of(['"B",,A,B,c', "1,2,3,4,5", '"B",,A,B,c', "B,,A,B,c", "1,2,3"])
    )
    assert collect_sorted_tuples(layout.records(parsed_df), "line_no", *"abc") == [
        (2, "3", "1", None),
        (4, "A", "B", None),
    ]
    assert collect_sorted_tuples(layout.faults(parsed_df), "line_no", "reason") == [
        (5, "malformed")
    ]


def test_fixed_width_uses_character_offsets_and_parses_truncated_lines(lines_of):
    full_line = samples.upland_line(
        product="MS",
        member="\t😀ÖRN X\N{NO-BREAK SPACE}",
        zip="01234",
        umid="0000000421",
    )
    parsed_df = UPLAND.layout.parse(
        lines_of([full_line, full_line[:863], full_line[:862], full_line[:334], " \t"])
    )
    assert collect_sorted_tuples(
        UPLAND.layout.records(parsed_df), "line_no", "member", "zip", "umid"
    ) == [
        (1, "😀ÖRN X", "01234", "0000000421"),
        (2, "😀ÖRN X", "01234", "0"),
        (3, "😀ÖRN X", "01234", None),
        (4, "😀ÖRN X", "01", None),
        (5, None, None, None),
    ]
    assert collect_sorted_tuples(
        UPLAND.layout.faults(parsed_df), "line_no", "reason"
    ) == [(3, "short"), (4, "short"), (5, "blank")]


def test_xml_well_formedness_check_matches_strict_parser(lines_of):
    rng = Random(5)
    tags = ["Policy", "PolNumber", "Life", "Person", "x"]
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{}/>", "<{0}>t</{0}>", '<{} id="1>">')
    ]
    fragments += [
        "t",
        " ",
        "&amp;",
        "&",
        "&nbsp;",
        "<",
        ">",
        "<!-- c -->",
        "<![CDATA[<]]>",
        "<?p i?>",
        '<x a="1" a="2"/>',
    ]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(4000)]
    lines = bodies[:2000] + [f"<Policy>{body}</Policy>" for body in bodies[2000:]]

    parse_errors = collect_by_line_no(
        MOORLAND.layout.faults(MOORLAND.layout.parse(lines_of(lines)))
    )
    mismatches = [
        line
        for i, line in enumerate(lines, start=1)
        if (i in parse_errors) != (brute_force.parse_xml_line(line) is None)
    ]
    assert not mismatches


def test_xml_fields_use_first_child_with_exact_name(lines_of):
    coverage = '<Coverage><LifeParticipant PartyID="p"/></Coverage>'
    cases = {
        "<PolNumber> 007 </PolNumber><PolNumber>2</PolNumber>": (" 007 ", None),
        "<PolNumber/><PolNumber>2</PolNumber>": (None, None),
        "<polnumber>1</polnumber><PolNumber tc='9'>2</PolNumber>": ("2", None),
        "<Rider><PolNumber>1</PolNumber></Rider>": (None, None),
        "<PolNumber>a&amp;lt;&#233;<![CDATA[<b>]]> ID=1</PolNumber>": (
            "a&lt;é<b> ID=1",
            None,
        ),
        f"<Life>{coverage}<Coverage/></Life>": (None, "p"),
        f"<Life><Coverage/>{coverage}</Life>": (None, None),
        f"<Life/><Life><Rider/></Life><Life>{coverage}</Life>": (None, "p"),
        "<PolNumber>A<b>x</b></PolNumber><PolNumber>2</PolNumber>": (None, None),
        "<PolNumber>A<PlanName>x</PlanName></PolNumber>": (None, None),
        "<PolNumber>A&lt;b&gt;<!-- <c> -->x</PolNumber>": ("A<b>x", None),
        f"<Life>{coverage.replace('PartyID', 'partyid')}</Life>": (None, None),
    }
    lines = [f"<Policy>{body}</Policy>" for body in cases] + [
        "<policy/>",
        "<PolicyList><Policy/></PolicyList>",
    ]
    policies_df = MOORLAND.policies(MOORLAND.layout.parse(lines_of(lines)))
    expected = [
        (line_no, *fields) for line_no, fields in enumerate(cases.values(), start=1)
    ]
    assert collect_sorted_tuples(
        policies_df, "line_no", "policy_number", "party_id"
    ) == sorted(expected, key=repr)


def test_xml_any_depth_extracts_nested_fields(lines_of):
    layout = XmlElements(
        {"Policy": {"code": "ProductCode", "party": "Life/LifeParticipant/@PartyID"}},
        any_depth=True,
    )
    coverage = '<Coverage><ProductCode>7</ProductCode><LifeParticipant PartyID="p"/></Coverage>'
    nested_policy = f"<Policy><Life>{coverage}</Life></Policy>"
    parsed_df = layout.parse(
        lines_of([nested_policy, "<Policy/>", "<Policy>", "<Party/>"])
    )
    assert collect_sorted_tuples(
        layout.records(parsed_df), "line_no", "code", "party"
    ) == [(1, "7", "p"), (2, None, None)]
    assert collect_sorted_tuples(layout.faults(parsed_df), "line_no") == [(3,)]


def test_party_join_uses_only_last_record_in_same_file(spark, given):
    complete_party = samples.moorland_party(
        "p", LastName="SAMPLE", BirthDate="1950-03-07"
    )
    policy = samples.moorland_policy("p", EffDate="soon")
    contents = {
        "Moorland/a": [policy, policy, complete_party],
        "Moorland/b": [complete_party, policy, '<Party id="p"/>'],
        "Moorland/c": [policy],
    }
    insured_df = files.moorland_insured_policies(
        spark, given(**samples.archive(contents))
    )
    assert collect_sorted_tuples(insured_df, "file_path", "last_name", "complete") == [
        *[("Moorland/a", "SAMPLE", True)] * 2,
        ("Moorland/b", None, False),
        ("Moorland/c", None, False),
    ]


def test_transcoding_round_trips_records_and_quarantines_malformed_lines(
    spark, given, warehouse
):
    values = [
        " padded\t",
        '"',
        'a"",b',
        "\\",
        "back\\,slash",
        "#",
        "007",
        "null",
        "\\N",
        "a\rb",
        "é😀",
    ]
    values += [
        "".join(Random(n).choices("a ,\"\\\t#'\r\n\0", k=1 + n % 5))
        for n in range(2000)
    ]
    lines = [samples.alder_line(company=value, gender=value) for value in values] + [
        "too,few"
    ]
    input_dir = given(
        **samples.archive({samples.delivery_path("Alder", samples.TODAY): lines})
    )

    records_df = files.read_alder_files(spark, input_dir, warehouse).orderBy("line_no")
    assert [(row.company, row.policy, row.gender) for row in records_df.collect()] == [
        (v, None, v) for v in values
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, warehouse).read("archive_quarantine"), "line"
    ) == [("too,few",)]


def test_identity_keys_match_crm_format(spark, given):
    contents = {
        "Alder": [
            samples.alder_line(
                insured_last="DE SAMPLE",
                insured_birth_date="3071950",
                zip="01234.0",
                eff_date="20210201",
                plan_desc="Dental Only 1000",
            )
        ],
        "Hazel": [
            samples.HAZEL_HEADER,
            'H1,"DE SAMPLE, PAT",03/7/1950,01234,CP - HMO,2/1/2021,12/31/9999',
        ],
        "Moorland": [
            samples.moorland_policy(
                "p", PolNumber="MOO42", Jurisdiction="ZZ", EffDate="2021-02-01"
            ),
            samples.moorland_party("p", LastName="DE SAMPLE", BirthDate="1950-03-07"),
        ],
        "Upland": [
            samples.upland_line(
                product="MS",
                member="DE SAMPLE",
                eff_date="02012021",
                dob="03071950",
                zip="01234",
                umid="421",
            )
        ],
    }
    archive = samples.archive(
        {
            samples.delivery_path(feed, samples.TODAY): lines
            for feed, lines in contents.items()
        }
    )
    staged_df = Archive(
        Tables(spark, given(**archive, code_maps=samples.CODE_MAPS))
    ).staged_rows()
    assert collect_sorted_tuples(
        staged_df, "feed", "policy_number", "identity_key", "term_date"
    ) == [
        ("Alder", None, "DE SAMPLE_1950_3_7_1234_Alder_2021_2_1_DVH", None),
        (
            "Hazel",
            "H1",
            "Desample_1950_03_7_1234_Hazel_2021_2_1_Medicare Advantage",
            date(9999, 12, 31),
        ),
        (
            "Moorland",
            "MOO42",
            "De sample_1950-3-7_ZZ_Moorland_2021-2-1_Rx (Part D)",
            None,
        ),
        (
            "Upland",
            "000000042-1",
            "De sample_1950_3_7_1234_Upland_2021_2_1_Medicare Supplement",
            None,
        ),
    ]


def test_staging_matches_brute_force_reference(spark, data_dir):
    data = read_tables(data_dir)
    expected = [
        row
        for file in brute_force.deliveries(data)
        for row in brute_force.stage_file(data, file)
    ]
    assert_same_rows(
        Archive(Tables(spark, data_dir)).canonical_rows().drop("plan"), expected
    )


def test_staged_rows_are_partitioned_by_source_file(spark, tangled_dir, warehouse):
    staged_df = staging.stage_hazel_feed(spark, tangled_dir, warehouse)
    (part_dir,) = Warehouse(spark, warehouse).parts("hazel_staged_files").values()
    partition_dirs = [
        name for name in Folder(spark, part_dir).names() if name.startswith("delivery=")
    ]
    assert len(partition_dirs) == staged_df.select("file_path").distinct().count() > 1


def test_replace_staged_rows_overwrites_only_feeds_with_a_delivery(
    spark, given, warehouse
):
    contents = {
        samples.delivery_path("Alder", date(2024, 1, 2)): [],
        samples.delivery_path("Alder", date(2024, 1, 1)): [
            samples.alder_line(policy="older")
        ],
    }
    existing_rows = [
        row
        for feed in (ALDER, HAZEL, UPLAND)
        for row in samples.make_staged_rows(feed.name, [("old",)])
    ]
    input_dir = given(**samples.archive(contents), staged_rows=existing_rows)

    for _ in range(2):
        assert collect_sorted_tuples(
            staging.replace_staged_rows(spark, input_dir, warehouse), "feed"
        ) == [("Hazel",), ("Upland",)]
    initial_parts, latest_parts = (
        Warehouse(spark, warehouse, version).parts("staged_rows")
        for version in (1, None)
    )
    assert initial_parts["Hazel"] == latest_parts["Hazel"]
