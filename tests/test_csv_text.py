"""CSV files held as text, against Python's own reader. File contents are made up where they are odd."""

import csv
import io
import re
from collections import defaultdict

import pytest

from tablewright.plans import emissions
from tablewright.sources.csv_text import column_misfits, csv_records

ODD = {
    "a": 'Unit ID,State\n1,"X, ""Y""\nZ"\r\n\n 2 ,\n3\n4,b,c\n',
    "b": '"state",UNIT id,\'Note\' (x, y),State\r\nAA,7,,BB\r\nCC,-8,n,DD',
    "c": "", "d": None, "e": "Unit ID\n", "f": "\n\nUnit ID\nx\n12\n" + "5\n" * 60,
}


def clean(name):
    return re.sub("[()',]", "", name.strip(" ").lower().replace(" ", "_"))


def plain_records(text):
    """(number, headings, fields) by Python's reader."""
    rows = [r for r in csv.reader(io.StringIO(text or "", newline="")) if r]
    return [(i, [clean(h) for h in rows[0]], [f.strip(" ") for f in r])
            for i, r in enumerate(rows) if i]


def plain_misfits(files):
    values, found = defaultdict(list), []
    for name, text in files:
        for number, headings, fields in plain_records(text):
            if len(headings) != len(fields):
                found.append((name, number, None, "length", None, None))
                continue
            for i, (heading, field) in enumerate(zip(headings, fields)):
                if field and headings.index(heading) == i:
                    values[heading].append((name, number, field))
    for heading, items in values.items():
        for kind, pattern in (("bigint", "-?[0-9]+"), ("double", r"-?[0-9]+(\.[0-9]+)?")):
            wrong = [i for i in items if not re.fullmatch(pattern, i[2])]
            if 100 * (len(items) - len(wrong)) >= 95 * len(items):
                found += [(name, number, heading, "type", kind, field) for name, number, field in wrong]
                break
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def odd_files(spark):
    return spark.createDataFrame(list(ODD.items()), "file string, text string")


def test_records_equal_the_standard_reader(odd_files):
    got = [(r.file, r.record_no, r.headings, r.fields)
           for r in csv_records(odd_files, "file", "text").collect()]
    want = [(name, *record) for name, text in ODD.items() for record in plain_records(text)]
    assert sorted(got) == sorted(want)


def test_misfits_of_odd_files(odd_files):
    found = column_misfits(csv_records(odd_files, "file", "text"), "file")
    assert sorted(map(tuple, found.collect()), key=str) == plain_misfits(ODD.items())
    assert ("f", 1, "unit_id", "type", "bigint", "x") in [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_exports(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files = [(r.file_name, r.content) for r in
             spark.read.parquet(f"{path}/emission_exports.parquet").collect()]
    misfits = emissions.emission_exports_misfits_job(spark, path)
    assert sorted(map(tuple, misfits.collect()), key=str) == plain_misfits(files)

    def value(record, name, kind):
        headings, fields = record
        text = fields[headings.index(name)] if name in headings else ""
        if kind == "string":
            return text or None
        number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?" if kind == "double" else "-?[0-9]+", text)
        return None if not number else float(text) if kind == "double" else int(text)

    want = [(name, number, *[value((headings, fields), c, kind)
                             for c, kind in emissions.EXPORT_COLUMNS.items()])
            for name, text in files for number, headings, fields in plain_records(text)
            if len(headings) == len(fields)]
    loaded = emissions.emission_exports_load_job(spark, path)
    assert loaded.columns == ["file_name", "record_no", *emissions.EXPORT_COLUMNS]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(want, key=str)
