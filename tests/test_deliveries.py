"""Untyped deliveries: columns by name and types over all files, plain and zipped."""

from __future__ import annotations

import zipfile

import pytest

from screenlab.sources.archives import read_zipped_csv
from screenlab.sources.deliveries import read_delivery


def _zip(path, text):
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("notes.txt", "no table\n")
        archive.writestr("rows.CSV", text)


def test_types_and_columns_over_all_files(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('n,x,t,only_a\n1,2,"q, ""r""",7\n2\n,NA, s ,\n')
    (tmp_path / "b.csv").write_text("t,x,n\nNaN,1e3,9223372036854775807\n")
    _zip(tmp_path / "c.zip", "x,n,t,none\n.5,-3,12,null\n4,5\n")
    found = read_delivery(spark, str(tmp_path))
    assert dict(found.dtypes) == {"n": "bigint", "x": "double", "t": "string", "only_a": "bigint", "none": "double"}
    rows = {tuple(r) for r in found.select("n", "x", "t", "only_a", "none").collect()}
    assert rows == {
        (1, 2.0, 'q, "r"', 7, None),
        (2, None, None, None, None),
        (None, None, " s ", None, None),
        (2**63 - 1, 1000.0, None, None, None),
        (-3, 0.5, "12", None, None),
        (5, 4.0, None, None, None),
    }


@pytest.mark.parametrize("record", ['1,"2,3",', "1,2,3,4"])
def test_a_record_with_too_many_fields_names_its_file(spark, tmp_path, record):
    (tmp_path / "good.csv").write_text('a,b\n1,"2,3"\n')
    (tmp_path / "long.csv").write_text(f"a,b\n1,2\n{record}\n")
    with pytest.raises(Exception, match="long.csv"):
        read_delivery(spark, str(tmp_path)).collect()
    _zip(tmp_path / "wide.zip", f"a,b\n{record}\n")
    (tmp_path / "long.csv").write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match="wide.zip"):
        read_delivery(spark, str(tmp_path)).collect()


def test_columns_of_later_archives_stay(spark, tmp_path):
    _zip(tmp_path / "a.zip", "a\n1\n")
    _zip(tmp_path / "b.zip", "b,a\n2,3\n")
    assert sorted(map(tuple, read_zipped_csv(spark, str(tmp_path)).select("a", "b").collect()), key=str) == [(1, None), (3, 2)]


def test_nothing_delivered(spark, tmp_path):
    with pytest.raises(ValueError, match="no CSV header"):
        read_delivery(spark, str(tmp_path))
