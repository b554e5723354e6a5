"""Reports on a capture, against rows worked out by hand. All posts are made up for the tests."""

from datetime import datetime, timezone

from tidings.plans import collection

STATUS = "status_id bigint, created_at timestamp, user struct<id: bigint, screen_name: string>, text string, retweeted_status struct<id: bigint, screen_name: string>"
TRACKED = "keyword_id int, topic string, keyword string, mode string, since date, until date, max_posts int"


def at(hour, minute):
    return datetime(2020, 10, 3, hour, minute, tzinfo=timezone.utc)


def tables(spark):
    statuses = [
        (1, at(9, 0), (7, "a"), "Vantor wins", None),
        (1, at(9, 0), (7, "a"), "Vantor wins", None),  # delivered again
        (2, at(9, 59), (7, "a"), "@VantorForAll and quillon", None),
        (3, at(10, 0), (None, "b"), "vantor", None),
        (4, at(10, 5), (8, "c"), "RT vantor", (1, "a")),
        (5, at(10, 6), (8, "c"), None, None),
    ]
    tracked = [
        (1, "vantor", "VANTOR", "track", None, None, None),
        (2, "vantor", "vantorforall", "track", None, None, None),
        (3, "quillon", "Quillon", "track", None, None, None),
        (4, "quillon", "absent", "track", None, None, None),
        (5, "vantor", "vantor", "search", None, None, None),
    ]
    return spark.createDataFrame(statuses, STATUS), spark.createDataFrame(tracked, TRACKED)


def test_hourly_volume(spark):
    rows = collection.hourly_volume(*tables(spark)).selectExpr("topic", "hour(hour)", "minute(hour)", "posts", "authors").collect()
    assert {tuple(r) for r in rows} == {("vantor", 9, 0, 2, 1), ("vantor", 10, 0, 1, 0), ("quillon", 9, 0, 1, 1)}


def test_keyword_yield(spark):
    rows = collection.keyword_yield(*tables(spark)).select("keyword_id", "keyword", "records", "only_records").collect()
    assert {tuple(r) for r in rows} == {(1, "VANTOR", 4, 3), (2, "vantorforall", 1, 0), (3, "Quillon", 1, 1), (4, "absent", 0, 0)}
