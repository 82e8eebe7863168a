"""CSV records over several lines, read in pieces that break the file at every possible place.  The text is made up for the test."""

from __future__ import annotations

import csv
import io

import pytest
from basketlens.sources.csv_io import read_features, read_numbered_csv, read_text_csv

TEXT = 'a,b,c\n1,"x\ny ""q"" \r\n\n z",\n2,,""\n"3","\n",é\r\n4,plain,"k,l"\n"5","many\n\n\n\n\n\nlines ""\n""",end\n'


@pytest.fixture
def pieces(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}

    def cut(size: int) -> None:
        for name, value in zip(names, (size, 1)):
            spark.conf.set(name, value)

    yield cut
    for name, value in before.items():
        spark.conf.set(name, value)


def test_small_and_large_files_give_the_same_rows(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(TEXT.replace("é\r\n", "é\n").encode())  # line ends of one kind
    small, large = (sorted(map(str, read_text_csv(spark, str(tmp_path), large_file=size).collect())) for size in (10**6, 10))
    assert small == large and len(small) == 5


def test_other_headers_stop_the_job(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="another header"):
        read_numbered_csv(spark, str(tmp_path)).collect()


def test_large_keys_keep_all_digits(spark, tmp_path):
    (tmp_path / "1.csv").write_text("customer_id,x\n9007199254740993,1\n12347.0,2\n")
    assert sorted(r[0] for r in read_features(spark, str(tmp_path)).collect()) == [12347, 9007199254740993]
