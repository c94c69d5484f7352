"""Readers and writers: text lines, delimited text, key/value text."""

import os
import tempfile

from conftest import rows
from seqstats.sources.delimited import read_delimited, split_delimited


def test_read_delimited_keeps_quotes_and_trims(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = ['"","time","value"', ' "1" , 2000.25 ,  10 ', '"2",2001']
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = rows(read_delimited(spark, folder, ["f1", "f2", "f3"]))
    assert got == [('""', '"time"', '"value"'), ('"1"', "2000.25", "10"), ('"2"', "2001", None)]
    table = spark.createDataFrame([(l,) for l in lines], "line string")
    assert rows(split_delimited(table, "line", ["f1", "f2", "f3"])) == got
