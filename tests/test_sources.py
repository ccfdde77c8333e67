"""Workbook reader, CSV hand-over and run records on small tables built here."""

import zipfile

import pytest
from pyspark.sql import types as T

from churnlab.sources import tables, workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def make_workbook(path):
    # a made-up workbook for the test: shared strings, a number, an Excel serial date and an empty cell
    shared = (f'<sst {NS}><si><t>EmployeeID</t></si><si><t>Name</t></si><si><t>Hired</t></si>'
              '<si><t xml:space="preserve"> Zoë, "Z" </t></si></sst>')
    sheet = (f'<worksheet {NS}><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>45292.5</v></c></row>'
             '<row r="3"><c r="A3"><v>8</v></c><c r="C3" t="inlineStr"><is><t>2024-01-02 03:04:05</t></is></c></row>'
             '</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/'
                    'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                    'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                    'Type="worksheet"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)


def test_read_workbooks(spark, tmp_path):
    make_workbook(tmp_path / "book_a.xlsx")
    schema = T.StructType([T.StructField("EmployeeID", T.LongType()), T.StructField("Name", T.StringType()),
                           T.StructField("Hired", T.TimestampNTZType()), T.StructField("source_file", T.StringType())])
    rows = sorted(workbooks.read_workbooks(spark, str(tmp_path), schema).collect())
    assert [r["EmployeeID"] for r in rows] == [7, 8]
    assert rows[0]["Name"] == ' Zoë, "Z" ' and rows[1]["Name"] is None
    assert str(rows[0]["Hired"]) == "2024-01-01 12:00:00" and str(rows[1]["Hired"]) == "2024-01-02 03:04:05"
    assert {r["source_file"] for r in rows} == {"book_a.xlsx"}


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        workbooks.read_workbooks(spark, str(tmp_path / "absent"), T.StructType([]))


def test_csv_round_trip_and_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a, "b"', " x "), (2, "", None), (3, "line\nbreak", "é–ü")],
                               "id bigint, t string, u string")
    path = str(tmp_path / "stage")
    tables.write_csv(df, path)
    tables.write_csv(df, path)
    back = sorted(tuple(r) for r in tables.read_csv(spark, path, df.schema).collect())
    assert back == [(1, 'a, "b"', " x "), (2, None, None), (3, "line\nbreak", "é–ü")]


def test_csv_files_stay_small_however_large_a_partition_is(spark, tmp_path):
    df = spark.range(25).coalesce(1).selectExpr("id", "concat('line', char(10), id) AS text")
    path = tables.write_csv(df, str(tmp_path / "csv"), file_rows=10)
    assert len(list((tmp_path / "csv").glob("part-*"))) == 3
    assert sorted(tables.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())
