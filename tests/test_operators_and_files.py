import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from regionpanel.functions import columns as C
from regionpanel.operators import relational as R
from regionpanel.sources import files
from regionpanel.sources.licenses import license_roster


def test_zero_pad_keeps_long_text(spark):
    df = spark.createDataFrame([(1,), (12,), (123,)], "m int")
    assert [r[0] for r in df.select(C.zero_pad("m")).collect()] == ["01", "12", "123"]


def test_split_pick(spark):
    df = spark.createDataFrame([("a\nb\nc",), ("a",), (None,)], "t string")
    got = df.select(C.split_pick("t", "\n", 2).alias("second"), C.split_pick("t", "\n", -1).alias("last")).collect()
    assert [tuple(r) for r in got] == [("b", "c"), (None, "a"), (None, None)]


def test_zero_non_finite(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (3.5,)], "v double")
    assert [r[0] for r in df.select(C.zero_non_finite("v")).collect()] == [0.0, 0.0, 0.0, 0.0, 3.5]


def test_recode_passes_other_values(spark):
    df = spark.createDataFrame([("ret",), ("med",), (None,)], "s string")
    assert [r[0] for r in df.select(C.recode("s", {"ret": "rec"})).collect()] == ["rec", "med", None]


def test_normalize_headers_and_projections(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Median Income - X", "Per Capita - Y", "Year"])
    assert R.normalize_headers(df, cut_at=" -").columns == ["median_income", "per_capita", "year"]
    with pytest.raises(ValueError):
        R.normalize_headers(spark.createDataFrame([(1, 2)], ["A b", "a B"]))
    assert R.project_by_position(df, -2, names=["p", "y"]).columns == ["p", "y"]
    assert R.project_by_pattern(df, contains="-", exclude=("Per Capita - Y",)).columns == ["Median Income - X"]


def test_left_join_suffixed(spark):
    left = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k string, m int, v int")
    right = spark.createDataFrame([("a", 1, 5)], "k string, m int, v int")
    out = R.left_join_suffixed(left, right, ["k", "m"])
    assert out.columns == ["k", "m", "v_x", "v_y"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 10, 5), ("b", 2, 20, None)]


def test_union_tagged(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "z")], "x int, y string")
    out = R.union_tagged({"a": a, "b": b}, "source")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", "z")]


def test_csv_catalog_nulls_tokens_and_types(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "sales.csv"), "w") as f:
        f.write("county,year,med_sales\nA,2019,1.5\nB,2019,NA\nC,N/A,\n")
    with open(os.path.join(folder, "other.csv"), "w") as f:
        f.write("x\nnull\n7\n")
    schema = T.StructType([T.StructField("county", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("med_sales", T.DoubleType())])
    tables = files.csv_catalog(spark, folder, {"sales": schema})
    assert sorted(tables) == ["other", "sales"]
    assert sorted(tuple(r) for r in tables["sales"].collect()) == [("A", 2019, 1.5), ("B", 2019, None), ("C", None, None)]
    assert [r.x for r in tables["other"].collect()] == [None, "7"]


def _workbook(rows: dict[int, list]) -> bytes:
    """A minimal workbook written for the test, with shared and inline strings and a gap."""
    strings, sheet_rows = [], []
    for r, cells in sorted(rows.items()):
        xml_cells = []
        for i, value in enumerate(cells):
            if value is None:
                continue
            ref = f"{chr(ord('A') + i)}{r + 1}"
            if i % 2 == 0:
                strings.append(value)
                xml_cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        sheet_rows.append(f'<row r="{r + 1}">{"".join(xml_cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_become_cell_grids_and_rosters(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/licenses/xx"
    os.makedirs(folder)
    book = _workbook({
        0: ["Made-up licensees as of 07/01/2016"],
        1: ["Licensee", "DBA", "License Type ", "License #", "Street Address", "City", "ZIP"],
        2: ["A Co", None, "Center", "402M-1", "1 Main", "Town", "10001"],
        4: ["B Co", "B", "Center", "402M-2", "2 Main", "Town", "10002.0"],
    })
    with open(os.path.join(folder, "med_2016.xlsx"), "wb") as f:
        f.write(book)
    cells = files.workbook_cells(spark, os.path.dirname(folder) + "/*/*.xlsx")
    rows = {r.row_no: r.cells for r in cells.collect()}
    assert rows[0] == ["Made-up licensees as of 07/01/2016"]
    assert rows[2] == ["A Co", None, "Center", "402M-1", "1 Main", "Town", "10001"]
    assert 3 not in rows
    roster = sorted((r.licensee, r.dba, r.license_num, r.zip) for r in license_roster(cells).collect())
    assert roster == [("A Co", None, "402M-1", "10001"), ("B Co", "B", "402M-2", "10002.0")]


def test_records_scan(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("lons", T.ArrayType(T.DoubleType()))])
    df = spark.createDataFrame([('{"qa:1": {"name": "A", "lons": [1.0, 2.0]}, "qa:2": {"name": "B", "lons": []}}',)], "j string")
    got = sorted((r.code, r.name, tuple(r.lons)) for r in files.records_scan(df, "j", schema).collect())
    assert got == [("qa:1", "A", (1.0, 2.0)), ("qa:2", "B", ())]
