"""Messages and viewing rows are made up for the tests."""

import pytest

from data_folders import sf_dir
from oracle import assert_same, duck
from tidepool.plans import audience, landing_audit

RECORDS = "topic string, partition int, offset long, value binary"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(landing_audit.topic_landing_audit, landing_audit.LANDING_AUDIT_SQL), (audience.show_also_watched, audience.ALSO_WATCHED_SQL)],
    ids=["landing", "audience"],
)
def test_jobs_equal_their_sql(spark, scale, job, sql):
    assert_same(job(spark, sf_dir(scale)), duck(sf_dir(scale)), sql)


def test_values_are_told_apart_and_gaps_become_ranges(spark, monkeypatch):
    values = [b'{"a": 1, "a": 2}', b' {"a": 1}\n', b'{"a": 1} junk', b"[1]", b"", b"{'a': 1}", b'{"a"', b"\xff\xfe", None]
    rows = [("t", 0, 3 * i, v) for i, v in enumerate(values)] + [("t", 0, 0, values[0])] * 2 + [("t", 1, 5, values[1]), ("t", 1, 6, None)]
    from tidepool.session import use_utc

    use_utc(spark)
    records = landing_audit.landed_records(spark.createDataFrame(rows, RECORDS))
    found = {r.partition: r for r in landing_audit.audit(records).collect()}
    assert tuple(found[0])[2:] == (0, 24, 9, 2, 16, 1, 1, 5, 2)
    assert tuple(found[1])[2:] == (5, 6, 2, 0, 0, 1, 0, 0, 1)
    for stretch in (4, 1 << 20):
        monkeypatch.setattr(landing_audit, "STRETCH", stretch)
        ranges = sorted(map(tuple, landing_audit.missing_ranges(records).collect()))
        assert ranges == [("t", 0, 3 * i + 1, 3 * i + 2) for i in range(8)]


def test_audiences_ignore_repeats_case_and_spaces(spark):
    rows = [(1, "A "), (1, " a"), (1, "b"), (2, "A"), (2, "B"), (3, "b"), (3, "c"), (4, "lonely")]
    found = audience.also_watched(spark.createDataFrame(rows, "id long, show_name string"), k=1).collect()
    assert {(r.show, r.other_show, r.common_viewers, round(r.similarity, 3)) for r in found} == {
        ("a", "b", 2, 0.667), ("b", "a", 2, 0.667), ("c", "b", 1, 0.333)
    }
