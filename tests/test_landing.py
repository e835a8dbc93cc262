"""End-to-end tests from landing files through the CLI to the policy table. All files are synthetic."""

from feedmend.cli import main
from feedmend.jobs import JOBS
from feedmend.plans import files
from feedmend.sources.landing import import_landing
from feedmend.sources.tables import Tables
from tests import samples
from tests.samples import ACTIVE, PENDING, TODAY
from tests.support import override_spark_conf, collect_sorted_tuples

DOCUMENT = """<?xml version="1.0" encoding="UTF-8"?>
<Feed>
  <Party id="p1">
    <Person>
      <LastName>DE SAMPLE</LastName>
      <BirthDate>1950-03-07</BirthDate>
    </Person>
  </Party>
  <Party id="p2"/>
  <Holding>
    <Policy>
      <PolNumber>007</PolNumber>
      <PlanName>Dental &amp;
Vision</PlanName>
      <PolicyStatus tc="1">Issued</PolicyStatus>
      <Jurisdiction>ZZ</Jurisdiction>
      <EffDate>2021-02-01</EffDate>
      <Life><Coverage><LifeParticipant PartyID="p1"/></Coverage></Life>
    </Policy>
  </Holding>
</Feed>
"""


def write_landing_files(landing_dir, contents: dict[str, str]) -> str:
    for path, text in contents.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(text.encode())
    return str(landing_dir)


def test_import_preserves_line_order_across_file_splits(spark, tmp_path):
    path = "Hazel/EP10 [a+b] 100%.csv"
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 2001)]
    tables = Tables(spark, tmp_path / "data")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        import_landing(
            tables,
            write_landing_files(tmp_path / "landing zone", {path: "\r\n".join(lines)}),
        )
    assert sorted(collect_sorted_tuples(tables.read("feed_lines"))) == [
        (path, n, line) for n, line in enumerate(lines, start=1)
    ]


def test_import_is_idempotent_and_catalogs_empty_files(spark, given, tmp_path):
    tables = Tables(spark, given())
    landing_dir = tmp_path / "landing"
    contents = {
        "Hazel/EP10_a": "x\n",
        "Hazel/EP10_b": "",
        "Hazel/other": "y\n",
        "Hazel/.EP10_uploading": "z\n",
    }
    assert import_landing(tables, write_landing_files(landing_dir, contents)) == 3
    assert import_landing(tables, str(landing_dir)) == 0
    assert (
        import_landing(
            tables, write_landing_files(landing_dir, {"Hazel/EP10_c": "x\n"})
        )
        == 1
    )
    assert collect_sorted_tuples(
        files.feed_file_catalog(spark, tables.folder), "file_path", "line_count"
    ) == [
        ("Hazel/EP10_a", 1),
        ("Hazel/EP10_b", 0),
        ("Hazel/EP10_c", 1),
    ]


def test_xml_import_produces_one_line_per_element(spark, tmp_path):
    tables = Tables(spark, tmp_path / "data")
    truncated_xml = DOCUMENT[: DOCUMENT.index("</EffDate>")]
    import_landing(
        tables,
        write_landing_files(
            tmp_path / "landing",
            {"Moorland/a.xml": DOCUMENT, "Moorland/b.xml": truncated_xml},
        ),
    )

    policies_df = files.read_moorland_policies(spark, tables.folder)
    assert collect_sorted_tuples(
        policies_df, "policy_number", "plan_name", "party_id"
    ) == [("007", "Dental &\nVision", "p1")]
    parties_df = files.read_moorland_parties(spark, tables.folder).filter(
        "file_path = 'Moorland/a.xml'"
    )
    assert collect_sorted_tuples(parties_df, "party_id", "last_name") == [
        ("p1", "DE SAMPLE"),
        ("p2", None),
    ]
    assert set(
        collect_sorted_tuples(
            files.quarantine_bad_lines(spark, tables.folder), "file_path"
        )
    ) == {("Moorland/b.xml",)}


def test_xml_import_preserves_all_elements(spark, tmp_path):
    policy = "<Policy><Life><Coverage>\n<PaymentAmt unit='EUR'>12.50</PaymentAmt></Coverage></Life></Policy>"
    tables = Tables(spark, tmp_path / "data")
    document = f"<Feed>{policy}<Remark>call back</Remark></Feed>"
    import_landing(
        tables, write_landing_files(tmp_path / "landing", {"Moorland/a.xml": document})
    )
    assert collect_sorted_tuples(tables.read("feed_lines"), "line_no", "line") == [
        (1, policy),
        (2, "<Remark>call back</Remark>"),
    ]
    for text in ("12.50", "call back"):
        assert (
            files.search_feed_archive(spark, tables.folder, text, newest=0).count() == 1
        )


def test_cli_updates_policy_table_from_raw_files(
    spark, given, tmp_path, warehouse, capsys
):
    pending_policy = samples.policy(
        1, "Moorland", "Unknown", "De sample_1950-3-7_ZZ_Moorland_2021-2-1", PENDING
    )
    input_dir = given(**samples.make_crm_tables([pending_policy]))
    landing_dir = write_landing_files(
        tmp_path / "landing", {"Moorland/a.xml": DOCUMENT}
    )
    output_dir = str(tmp_path / "output")

    assert main(["import", "--landing", landing_dir, "--data", input_dir]) == 0
    assert main(["run", "feed_backlog_status", "--data", input_dir]) == 0
    assert "Moorland/a.xml" in capsys.readouterr().out
    assert (
        main(
            [
                "update",
                "--data",
                input_dir,
                "--warehouse",
                warehouse,
                "--feed",
                "Moorland",
                "--today",
                str(TODAY),
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "Moorland is up to date (last file applied: Moorland/a.xml)\n"
    )
    assert main(["show", "--warehouse", warehouse]) == 0
    assert "ledger\tMoorland/a.xml" in capsys.readouterr().out
    assert main(["show", "policies", "--warehouse", warehouse]) == 0
    assert "007" in capsys.readouterr().out
    assert (
        main(
            [
                "export",
                "--data",
                input_dir,
                "--warehouse",
                warehouse,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "policy_number", "status", "approval_date"
    ) == [("007", ACTIVE, TODAY)]
    assert (
        main(
            [
                "export",
                "--data",
                input_dir,
                "--warehouse",
                warehouse,
                "--output",
                f"{output_dir}-again",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output_dir}-again").isEmpty()

    given(policy_export=[pending_policy | {"days_in_force": 300.0}])
    assert main(["refresh", "--data", input_dir, "--warehouse", warehouse]) == 0
    assert (
        main(
            [
                "export",
                "--everything",
                "--data",
                input_dir,
                "--warehouse",
                warehouse,
                "--output",
                f"{output_dir}-all",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}-all"), "policy_number", "status"
    ) == [("007", ACTIVE)]


def test_ingest_command_updates_policies_from_landing_files(
    spark, given, tmp_path, warehouse, capsys
):
    pending_policy = samples.policy(
        1, "Moorland", "Unknown", "De sample_1950-3-7_ZZ_Moorland_2021-2-1", PENDING
    )
    contents = {
        "Moorland/a [1].xml": DOCUMENT,
        "Moorland/.uploading": "<Fe",
        "Other/b": "x",
        "readme": "x",
    }
    path_args = [
        "--data",
        given(**samples.make_crm_tables([pending_policy])),
        "--landing",
        write_landing_files(tmp_path / "in [x]", contents),
    ]
    assert main(["import", *path_args, "--warehouse", warehouse]) == 0
    assert (
        main(["ingest", *path_args, "--warehouse", warehouse, "--feed", "Moorland"])
        == 0
    )
    assert (
        capsys.readouterr().out
        == "1 new files\nMoorland is up to date (last file applied: Moorland/a [1].xml)\n"
    )
    tables = Tables(spark, path_args[1], warehouse)
    assert collect_sorted_tuples(
        tables.read("policies"), "policy_number", "status"
    ) == [("007", ACTIVE)]
    assert (
        tables.warehouse.read("imported_files").count() == 1
        and tables.read("feed_files").isEmpty()
    )


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
