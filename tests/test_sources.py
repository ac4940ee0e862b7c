"""File readers on small files written by the tests.

All rows below are made up for the tests.
"""

from __future__ import annotations

import io
import json
import os
import pickle
import tempfile
import zipfile

import numpy as np
import pandas as pd
import pytest

from storeloom.sources import binary_files, folders, text_files


def _folder() -> str:
    return tempfile.mkdtemp(prefix="storeloom-files-")


def test_normalize_name():
    assert text_files.normalize_name("Unnamed: 0") == "unnamed_0"
    assert text_files.normalize_name("Delay In Days") == "delay_in_days"
    assert text_files.normalize_name("") == "unnamed_0"
    assert text_files.normalize_name("Price ($)") == "price_"


def test_csv_null_versus_empty_text(spark):
    d = _folder()
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write('Order Id,Note\nORD1,\nORD2,""\nORD3," padded "\n')
    rows = {r.order_id: r.note for r in text_files.scan_csv(spark, os.path.join(d, "a.csv")).collect()}
    assert rows == {"ORD1": None, "ORD2": "", "ORD3": " padded "}


def test_mislabelled_tsv_is_sniffed(spark):
    d = _folder()
    path = os.path.join(d, "campaign_data.csv")
    with open(path, "w") as f:
        f.write('\t"campaign_id"\t"campaign_name"\t"campaign_description"\t"discount"\n')
        f.write('"0"\t"CAMPAIGN00001"\t" Spring "\t"say ""hi""\tnow"\t\n')
    r = text_files.scan_mislabelled_tsv(spark, path).first()
    assert r.asDict() == {"campaign_id": "CAMPAIGN00001", "campaign_name": " Spring ",
                          "campaign_description": 'say "hi"\tnow', "discount": None}
    comma = os.path.join(d, "real.csv")
    with open(comma, "w") as f:
        f.write("campaign_id,campaign_name\nC1,A\n")
    assert text_files.scan_mislabelled_tsv(spark, comma).columns == ["campaign_id", "campaign_name"]


def test_html_first_table_only():
    page = ("<html><table><tr><th>order_id</th><th>delay_in_days</th></tr>"
            "<tr><td>A&amp;B</td><td></td></tr><tr><td> é x </td><td><span></span></td></tr></table>"
            "<table><tr><td>other</td></tr></table></html>").encode()
    assert binary_files.html_first_table(page) == [["order_id", "delay_in_days"], ["A&B", None], [" é x ", ""]]


def _xlsx_bytes() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="T" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="w"/>'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>product_id</t></si><si><t>price</t></si>'
                                           f'<si><t>PRODUCT1</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                   f'</row><row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>13.7</v></c></row>'
                   f'<row r="3"><c r="A3" t="inlineStr"><is><t> P 2 </t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData/></worksheet>')
    return buf.getvalue()


def test_xlsx_first_sheet():
    assert binary_files.xlsx_first_sheet(_xlsx_bytes()) == [["product_id", "price"], ["PRODUCT1", "13.7"],
                                                            [" P 2 "]]


def test_pickle_shapes_and_refusal(spark):
    d = _folder()
    frame = pd.DataFrame({"order_id": ["O1", "O2"], "user_id": ["U1", None]})
    with open(os.path.join(d, "a.pkl"), "wb") as f:
        pickle.dump(frame, f)
    with open(os.path.join(d, "b.pkl"), "wb") as f:
        pickle.dump(np.array([[["O3", "U3"], ["O4", "U4"]]], dtype=object), f)
    with open(os.path.join(d, "c.pkl"), "wb") as f:
        pickle.dump({"order_id": "O5", "user_id": "U5"}, f)
    with pytest.raises(binary_files.UntrustedPickle):
        binary_files.scan_pickle(spark, d, ["order_id", "user_id"])
    rows = sorted(tuple(r)[1:] for r in binary_files.scan_pickle(spark, d, ["order_id", "user_id"],
                                                                  trusted=True).collect())
    assert rows == [("O1", "U1"), ("O2", None), ("O3", "U3"), ("O4", "U4"), ("O5", "U5")]


def test_folder_listing_and_counts(spark):
    d = _folder()
    os.makedirs(os.path.join(d, "x", "y"))
    with open(os.path.join(d, "a.CSV"), "w") as f:
        f.write("order_id\nO1\nO2\n")
    with open(os.path.join(d, "x", "y", "b.csv"), "w") as f:
        f.write("order_id\nO3\n")
    for junk in ("notes.txt", os.path.join("x", "README")):
        with open(os.path.join(d, junk), "w") as f:
            f.write("junk\n")
    got = {r.path: (r.extension, r.reader, r.rows_read) for r in folders.rows_per_file(spark, d).collect()}
    assert got == {"a.CSV": ("csv", "csv", 2), "x/y/b.csv": ("csv", "csv", 1),
                   "notes.txt": ("txt", "skipped", 0), "x/README": ("", "skipped", 0)}


def test_ingest_sources_from_mixed_folders(spark):
    from datetime import datetime

    from storeloom.plans.staging import ingest_sources
    from storeloom.sinks.tables import Warehouse

    d = _folder()
    os.makedirs(os.path.join(d, "delays"))
    with open(os.path.join(d, "delays", "a.csv"), "w") as f:
        f.write("Unnamed: 0,Order Id,Delay In Days\n0,ORD1,2\n1,ORD2,\n")
    with open(os.path.join(d, "delays", "b.json"), "w") as f:
        json.dump([{"order_id": "ORD3", "delay_in_days": -1}], f)
    wh = Warehouse(spark, database="ingest_test")
    got = {r.source_table: (r.status, r.rows_loaded) for r in ingest_sources(
        spark, {"delivery_delays": os.path.join(d, "delays"), "order_headers": os.path.join(d, "none")},
        wh, datetime(2024, 6, 30)).collect()}
    assert got == {"delivery_delays": ("success", 3), "order_headers": ("missing", 0)}
    rows = sorted((r.order_id, r.delay_in_days) for r in wh.table("staging_delivery_delays").collect())
    assert rows == [("ORD1", 2), ("ORD2", None), ("ORD3", -1)]
