"""Random landing files (made up for the test) read back through Spark and
compared with Python's csv module."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rxlake.schemas import SOURCE_NAMES
from rxlake.sources import landing

FIELD = st.one_of(
    st.just(""), st.just("NULL"), st.just("null"), st.just("NA"), st.just(" padded "),
    st.text(alphabet='ab ,"\n1', min_size=1, max_size=8),
)
RECORD = st.lists(FIELD, min_size=1, max_size=25)


def _file_lines(records):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(SOURCE_NAMES)
    for r in records:
        writer.writerow(r)
    return buf.getvalue()[:-1].split("\n")


def _expected(path, text, year):
    out = []
    reader = csv.reader(io.StringIO(text, newline=""))
    for i, fields in enumerate(reader):
        if i == 0 or not fields:
            continue
        fields = (fields + [None] * 22)[:22]
        out.append((path, i, year, *[None if f in (None, "", "NULL", "null") else f for f in fields]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.lists(RECORD, min_size=0, max_size=12), min_size=1, max_size=3),
       block_lines=st.integers(min_value=1, max_value=6))
def test_random_files_match_python_csv(spark, files, block_lines):
    rows, listing, expected = [], [], []
    for n, records in enumerate(files):
        path = f"landing/year=202{n}/part{n}.csv"
        lines = _file_lines(records)
        listing.append((path, 1))
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
        expected += _expected(path, "\n".join(lines), 2020 + n)
    lines_df = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    files_df = spark.createDataFrame(listing, "path string, size_bytes bigint")
    got = [tuple(r) for r in landing.csv_dialect_scan(files_df, lines_df, block_lines=block_lines).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


# Made-up raw lines for the test, quotes anywhere.
RAW_LINE = st.text(alphabet='a,"" ', max_size=9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.lists(RAW_LINE, max_size=14), min_size=8, max_size=8), block_lines=st.integers(1, 5))
def test_stray_quotes_read_as_python_reads_them(spark, files, block_lines):
    rows, expected = [], []
    for n, body in enumerate(files):
        path = f"landing/year=202{n}/part.csv"
        lines = [",".join(SOURCE_NAMES), *body, "the,end"]
        if list(csv.reader(io.StringIO("\n".join(lines), newline="")))[-1] != ["the", "end"]:
            lines.append('"')  # closes the field left open
        rows += [(path, i, line) for i, line in enumerate(lines, 1)]
        expected += _expected(path, "\n".join(lines), 2020 + n)
    lines_df = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    got = [tuple(r) for r in landing.records_from_lines(lines_df, block_lines=block_lines).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_a_quote_that_never_closes_keeps_the_lines_after_it(spark):
    # Made-up file: the third line opens a field that nothing closes.
    text = [",".join(SOURCE_NAMES), '1,Tube 5" Clinic', '2,"North', "3,South", "4,West"]
    lines = spark.createDataFrame([("landing/year=2024/a.csv", i, t) for i, t in enumerate(text, 1)],
                                  "file_path string, line_number bigint, line string")
    got = sorted((r[1], r[3], r[4]) for r in landing.records_from_lines(lines).collect())
    assert got == [(1, "1", 'Tube 5" Clinic'), (2, "2", "North"), (3, "3", "South"), (4, "4", "West")]
    closed = lines.unionAll(spark.createDataFrame([("landing/year=2024/a.csv", 6, '5,East"')], lines.schema))
    assert landing.records_from_lines(closed).count() == 2
    records = landing.assemble_records(closed, max_record_lines=3).collect()
    assert sorted(r["ordinal"] for r in records) == [1, 2, 3, 4, 5, 6]
