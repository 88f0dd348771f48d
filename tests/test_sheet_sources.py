"""Tests for reading workbooks and CSV exports from disk. The corrupt files are synthetic test data."""

import io
import zipfile

import pytest
from pyspark.sql.functions import array_join, lower

from casemill.errors import SourceMissingError
from casemill.operators.sheets import merge_sheets, rejected_files, validate_files
from casemill.queries import inputs, loading
from casemill.sources.sheet_files import read_source_files, read_sheet_source
from casemill.sources.xlsx import Workbook
from tests.support import rows

XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

SHARED_STRINGS = """
    <si><t>NAME</t></si>
    <si><r><t xml:space="preserve">Ama </t></r><r><rPr/><t>Kofi</t></r><rPh><t>hint</t></rPh></si>
    <si><t>a_x000D_&#10;b &amp; _x005F_x0041_</t></si>
"""
STYLES = """
    <numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm"/><numFmt numFmtId="165" formatCode='[Red]0" days"'/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
NAMES_SHEET = '<row><c t="s"><v>0</v></c></row><row><c t="s"><v>1</v></c></row><row><c t="s"><v>2</v></c></row>'


def make_workbook(sheets: dict[str, str], properties: str = "") -> bytes:
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{i}"/>' for i, name in enumerate(sheets)
    )
    # A relationship target can be a relative or absolute path.
    targets = [f"/xl/tabs/{i}.xml" if i else "tabs/0.xml" for i in range(len(sheets))]
    relationships_xml = "".join(
        f'<Relationship Id="link{i}" Target="{target}"/>'
        for i, target in enumerate(targets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        workbook_xml = f'<workbook {XMLNS} xmlns:r="urn:links"><workbookPr {properties}/><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst {XMLNS}>{SHARED_STRINGS}</sst>")
        archive.writestr("xl/styles.xml", f"<styleSheet {XMLNS}>{STYLES}</styleSheet>")
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/tabs/{i}.xml",
                f"<worksheet {XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>1</v></c>', "Ama Kofi"),
        ('<c t="s"><v>2</v></c>', "a\r\nb & _x0041_"),
        ('<c t="inlineStr"><is><t> inline </t></is></c>', " inline "),
        ('<c t="str"><f>A1</f><v>worked out</v></c>', "worked out"),
        ('<c t="e"><v>#VALUE!</v></c>', "#VALUE!"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ("<c><v>2.33241234567E+11</v></c>", "233241234567"),
        ('<c s="1"><v>45720</v></c>', "2025-03-04 00:00:00"),
        ('<c s="2"><v>45720.75</v></c>', "2025-03-04 18:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>241234567</v></c>', "241234567"),
        ('<c s="3"><v>4</v></c>', "4"),
        ('<c s="1"/>', None),
    ],
)
def test_parses_cell_values(cell, text):
    workbook = Workbook(make_workbook({"May": f"<row>{cell}</row>"}))
    assert list(workbook.rows(workbook.sheets[0])) == [[text]]


def test_handles_sparse_cells_and_1904_date_system():
    sheet_xml = '<row r="2"/><row r="7"><c r="B7" s="1"><v>1</v></c><c r="AA7"><v>5</v></c></row>'
    workbook = Workbook(make_workbook({"May": sheet_xml}, 'date1904="1"'))
    assert list(workbook.rows(workbook.sheets[0])) == [
        [None, "1904-01-02 00:00:00", *[None] * 24, "5"]
    ]


def test_reads_workbook_directory_in_order_despite_corrupt_files(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "desk 1.xlsx").write_bytes(
        make_workbook({"June": NAMES_SHEET, "April": "<row>", "Blank": ""})
    )
    (tmp_path / "a.XLSX").write_bytes(make_workbook({"Unresolved": NAMES_SHEET}))
    (tmp_path / "cut.xlsx").write_bytes(make_workbook({"May": NAMES_SHEET})[:200])
    (tmp_path / "notes.txt").write_text("not a workbook")
    files_df = read_sheet_source(spark, str(tmp_path), "xlsx")

    assert [
        row[1:]
        for row in rows(
            validate_files(files_df), "file_id", "workbook", "sheet", "reason"
        )
    ] == [
        ("a", "Unresolved", None),
        ("cut", "", "unreadable_workbook"),
        ("desk 1", "June", None),
        ("desk 1", "April", "unreadable_sheet"),
        ("desk 1", "Blank", "no_record"),
    ]
    assert rows(merge_sheets(files_df), "row_no", "name") == [
        (1, "Ama Kofi"),
        (2, "a\r\nb & _x0041_"),
    ]
    assert rows(
        read_sheet_source(spark, str(tmp_path / "a.XLSX"), "xlsx"), "sheet"
    ) == [("Unresolved",)]


def test_csv_workbook_and_sheet_names_are_derived_from_path(spark, tmp_path):
    (tmp_path / "desk").mkdir()
    (tmp_path / "desk" / "March (2).csv").write_bytes(
        "NAME\r\nƆsei".encode("utf-8-sig")
    )
    (tmp_path / "desk" / "May.csv").write_bytes("NAME\r\nRené".encode("latin-1"))
    files_df = read_sheet_source(spark, str(tmp_path), "csv")
    assert rows(files_df, "workbook", "sheet") == [
        ("desk", "March (2)"),
        ("desk", "May"),
    ]
    assert rows(merge_sheets(files_df), "name") == [("Ɔsei",)]
    assert rows(rejected_files(validate_files(files_df)), "sheet", "reason") == [
        ("May", "not_utf8")
    ]


@pytest.mark.parametrize("source_format", ["table", "csv", "xlsx"])
def test_missing_source_error_includes_path(spark, tmp_path, source_format):
    with pytest.raises(SourceMissingError, match="nowhere"):
        read_sheet_source(spark, str(tmp_path / "nowhere"), source_format)


@pytest.mark.parametrize(
    ("source_format", "content", "reason"),
    [
        ("csv", b"NAME\nAma Kofi", "no_record"),
        ("xlsx", make_workbook({"May": NAMES_SHEET}), "unreadable_workbook"),
    ],
    ids=["csv", "xlsx"],
)
def test_every_file_is_loaded_or_rejected_and_read_only_once(
    spark, tmp_path, source_format, content, reason
):
    content_by_name = dict.fromkeys(
        ("desk/May", "desk/_June", "desk/.April", "_north/May"), content
    ) | {"desk/[July]": b""}
    content_by_path = {
        tmp_path / f"{name}.{source_format}": data
        for name, data in content_by_name.items()
    }
    for path, data in content_by_path.items():
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(data)
    files_df = read_sheet_source(spark, str(tmp_path), source_format)
    for path in content_by_path:
        path.write_bytes(b"changed after the delivery was read")
    assert [
        actual for _, actual in rows(validate_files(files_df), "file_id", "reason")
    ] == [None, None, None, reason, None]
    assert merge_sheets(files_df).filter("name = 'Ama Kofi'").count() == 4


def test_shuffles_file_paths_but_not_contents(spark, tmp_path, without_broadcast):
    (tmp_path / "May.csv").write_text("NAME")
    plan = (
        read_source_files(spark, str(tmp_path), (".csv",))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_read_plan, _, pre_read_plan = plan.partition("MapInArrow")
    assert (
        "Exchange" not in post_read_plan
        and "content" not in pre_read_plan.partition("Exchange")[2]
    )


def test_reads_workbook_with_many_sheets(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook({f"tab {i}": "" for i in range(17_000)})
    )
    (tmp_path / "b.xlsx").write_bytes(
        make_workbook({"last": f'<row><c s="1"/></row>{NAMES_SHEET}'})
    )
    files_df = read_sheet_source(spark, str(tmp_path), "xlsx")
    assert [sheet for _, sheet in rows(files_df, "file_id", "sheet")] == [
        *(f"tab {n}" for n in range(17_000)),
        "last",
    ]
    assert merge_sheets(files_df).filter("name = 'Ama Kofi'").count() == 1


def test_every_sample_workbook_yields_records_or_rejection_reason(spark, sample_dir):
    result_df = loading.read_workbook_files(spark, sample_dir)
    expected_names = {
        name.removesuffix(".xlsx")
        for (name,) in rows(inputs.workbook_files(spark, sample_dir), "file_name")
    }
    assert {name for (name,) in rows(result_df, "workbook")} == expected_names
    assert {"unreadable_workbook", "unreadable_sheet"} < {
        reason for (reason,) in rows(result_df, "reason")
    }
    headers_df = result_df.filter("row_no = 0 AND sheet = 'May'").select(
        lower(array_join("cells", ","))
    )
    assert rows(headers_df) and all("name" in text for (text,) in rows(headers_df))
