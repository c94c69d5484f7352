"""Reports and file jobs on small log lines and readings, all made up for the tests."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from conftest import rows
from seqstats.functions.logs import first_fault
from seqstats.plans import file_jobs, reports

TIME = "[10/Jan/2026:12:00:00 +0000]"
REQUEST = '"GET /a b HTTP/1.1"'


@pytest.mark.parametrize("line,fault", [
    ("   ", "empty"),
    (" h - - " + TIME, "host"),
    ("h", "ident"),
    ("h -  ", "user"),
    ("h - -", "time"),
    (f"h - - {TIME}\t {REQUEST} 200 5", "time"),
    (f"h - - [31/Feb/2026:12:00:00 +0000] {REQUEST} 20 5", "time"),
    (f"h - - {TIME} \"GET /a\" 200 5", "request"),
    (f"h - - {TIME} {REQUEST} 20 5", "status"),
    (f"h - - {TIME} {REQUEST} 200", "size"),
    (f"h - - {TIME} {REQUEST} 200 9999999999999999999 x", "size"),
    (f"h - - {TIME} {REQUEST} 200 5\t", "size"),
    (f"h - - {TIME} {REQUEST} 200 5 \"-\"", "rest"),
])
def test_first_fault(spark, line, fault):
    assert rows(spark.createDataFrame([(line,)], "line string").select(first_fault("line"))) == [(fault,)]


def test_log_means_from_files(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    for name, text in {"a": "h x 1\nh x 1\r\nh x 4\r", "b": "a\tb - 7  \nh x -\n\n"}.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(text)
    out_dir = tempfile.mkdtemp(prefix="means-") + "/out"
    assert sorted(rows(file_jobs.host_means_of_log_files(spark, folder, out_dir))) == [("a\tb", 7.0), ("h", 2.0)]


def test_quarterly_estimates_from_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for k in range(2):
        with open(f"{folder}/{k}.csv", "w") as out:
            out.write('"","time","value"\n' + "".join(f'"{i}", 1961.25 ,{i % 10}\n' for i in range(2000)))
    (quarter, mean, std, boot_mean, boot_std), = rows(file_jobs.quarterly_estimates_of_files(spark, folder))
    assert (quarter, mean) == ("Q2", 4.5) and std == pytest.approx(8.25**0.5)
    assert abs(boot_mean - mean) <= 6 * std / 1000**0.5 and boot_std == pytest.approx(std, rel=0.25)


def test_bootstrap_intervals_lie_within_the_sizes(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    sizes = {}
    for _, host, size in rows(reports.weblog.counted_entries(reports.tables.weblog_lines(spark, base))):
        sizes.setdefault(host, []).append(size)
    found = rows(reports.host_bytes_bootstrap_interval(spark, base))
    assert {h for h, s in sizes.items() if len(s) >= 100} <= {r[0] for r in found}
    assert all(min(sizes[h]) <= low <= high <= max(sizes[h]) for h, low, high in found)
