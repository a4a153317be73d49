# File contents and settings documents here are made up for the test.
import pytest

SETTINGS = "path string, modified_ts timestamp, length long, value string"


def landed(spark, rows):
    return spark.createDataFrame([(p, None, len(v.encode()), v) for p, v in rows], SETTINGS)


def test_commits_go_on_in_new_periods(spark, scratch_dir, monkeypatch):
    from eventflow.sinks import versions

    monkeypatch.setattr(versions, "COMMITS_PER_PERIOD", 3)
    commits = versions.SliceCommits(spark, scratch_dir, "commits")
    assert commits.latest().count() == 0
    for number in range(11):
        commits.commit(f"s{number % 7}", f"{number:04d}")
    assert {r.slice: r.version for r in commits.latest().collect()} == {
        f"s{k}": f"{k + 7 if k < 4 else k:04d}" for k in range(7)}
    assert len(commits._periods()) > 3
