"""Repairing rejected records and grouping conflicting load lines, on rows made up for the tests."""

import datetime as dt

from rivulet.model import CUSTOMERS, ORDERS
from rivulet.operators import quality, records
from rivulet.plans import changelog, initial_load

GOOD = '{"order_id":1,"customer_id":2,"order_date":"2024-01-05","total_amount":3.5}'
# Deliberately faulty order records: the text, and the row it should give (None: stays rejected).
FAULTY = {
    f'{{"schema":{{}},"payload":{GOOD}}}': (1, 2, 5, 3.5),
    f'{{"order_id":null,"payload":{GOOD}}}': (1, 2, 5, 3.5),
    '{"order_id":"7","customer_id":" 8 ","order_date":"2024-01-05","total_amount":"9.25"}': (7, 8, 5, 9.25),
    '{"payload":{"order_id":"7","customer_id":null,"total_amount":4}}': (7, None, None, 4.0),
    '{"order_id":"7.0"}': None,
    '{"order_id":1,"total_amount":"1,5"}': None,
    '{"order_id":1,"order_date":true}': None,
    '{"order_id":7.5,"payload":{"order_id":7}}': None,
    '{"id":7}': None,
    '{"payload":7}': None,
    '{"payload":{"payload":{"order_id":7}}}': None,
    '{"order_id":"7"': None,
    '{"order_id":"7"} {}': None,
    "": None,
}


def test_only_certain_faults_are_repaired(spark):
    rows = [(0, i, text) for i, text in enumerate(FAULTY)]
    rejected = spark.createDataFrame(rows, "partition int, offset long, raw_value string")
    got = {r.offset: r for r in records.repair_rejected(rejected, ORDERS).collect()}
    for i, want in enumerate(FAULTY.values()):
        r = got[i]
        assert (r.reason is None) == (want is not None), r
        if want:
            day = want[2] and dt.datetime(2024, 1, want[2])
            assert (r.order_id, r.customer_id, r.order_date, r.total_amount) == (want[0], want[1], day, want[3])


def test_repaired_records_were_rejected_before(spark, odd):
    repaired = {(r.partition, r.offset) for r in changelog.repair_dead_letters(spark, odd).collect()}
    rejected = {(r.partition, r.offset) for r in changelog.decode_dead_letter(spark, odd).collect()}
    assert repaired and repaired < rejected


def _groups(lines):
    """(file, line_no) -> first line and size of its group, by joining groups one line at a time."""
    groups: list[tuple[set, set]] = []
    for file, line_no, customer_id, email in lines:
        keys = {("id", customer_id)} if customer_id is not None else set()
        keys |= {("email", email.lower())} if email is not None else set()
        near = [g for g in groups if g[1] & keys]
        groups = [g for g in groups if not g[1] & keys]
        groups.append(({(file, line_no)}.union(*[g[0] for g in near]), keys.union(*[g[1] for g in near])))
    return {line: (*min(members), len(members)) for members, _ in groups for line in members}


def test_conflicts_join_through_ids_and_emails(spark):
    lines = [
        ("b", 2, 1, "x@a"), ("b", 3, 1, "y@a"), ("a", 9, 2, "Y@A"), ("a", 10, 2, None), ("a", 2, None, "z@a"),
        ("a", 3, None, None), ("a", 4, None, None), ("c", 2, 5, "1"), ("c", 3, 1, "X@a"), ("c", 4, 6, "5"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, customer_id long, email string")
    got = {(r.file, r.line_no): (r.group_file, r.group_line_no, r.group_rows) for r in quality.conflict_groups(df).collect()}
    assert got == _groups(lines)
    assert got["b", 2] == ("a", 9, 5)


def test_conflict_groups_of_the_load_files(spark, sf0001):
    lines = initial_load.converted(initial_load.load_lines(spark, sf0001), CUSTOMERS).select("file", "line_no", "customer_id", "email")
    got = initial_load.customer_conflict_groups(spark, sf0001).collect()
    want = _groups([tuple(r) for r in lines.collect()])
    assert len(got) == len(want)
    assert {(r.file, r.line_no): (r.group_file, r.group_line_no, r.group_rows) for r in got} == want
