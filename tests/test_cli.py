"""The command line drives the same jobs through the active session."""

from tidings import cli


def test_report_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "daily")
    assert cli.main(["report", "daily_sentiment", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["file_name", "date", "label", "n"]
    assert spark.read.parquet(out).count() > 0


def test_report_names_cover_the_jobs():
    names = set(cli.reports())
    assert {"daily_sentiment", "tfidf_by_bucket", "stream_posts", "collect_search"} <= names
