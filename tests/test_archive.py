# Messages here are made up for the test.
import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import messages_frame, multiset
from eventflow.operators.archive import archive_manifest, hot_companies, late_arrivals
from eventflow.operators.decode import extract_archive_fields
from eventflow.plans.archive import compact_files
from eventflow.sinks.archive import read_archive, write_archive
from eventflow.sinks.folders import read_folders, write_folders
from eventflow.streaming.outputs import place_for_archive


def payload(company, ts="2025-03-09T23:30:00Z"):
    c = "null" if company is None else f'"{company}"'
    return '{"companyId":%s,"ts":"%s","item":{"itemId":"i","sku":"s"},"userAccountId":"u","couponCode":""}' % (c, ts)


def sample(spark):
    values = [payload("hot") for _ in range(30)] + [
        payload("co1", "2025-03-10T08:30:00+09:00"), payload(None), payload("../x"), None, "",
        '{\n "companyId": "pretty",\n "ts": "2025-03-01T00:00:00Z"\n}', "not json", payload("c o+é"),
    ]
    df = messages_frame(spark, values)
    twice = df.filter(F.col("seq") <= 2)  # rows landed twice
    return df.unionByName(twice)


def placed(spark):
    return place_for_archive(extract_archive_fields(sample(spark)))


def test_round_trip_keeps_every_message(spark, scratch_dir):
    rows = placed(spark)
    root = os.path.join(scratch_dir, "archive")
    write_archive(rows, root, "all")
    back = read_archive(spark, root)
    expected = Counter((r.destination, r.window_start, r.value or "") for r in rows.collect())
    assert Counter((r.destination, r.window_start, r.text) for r in back.collect()) == expected
    # every file's bytes are exactly its messages, each newline-terminated
    for r in back.select("file_name").distinct().collect():
        content = open(os.path.join(root, r.file_name), encoding="utf-8").read()
        texts = [x.text for x in back.filter(F.col("file_name") == r.file_name).orderBy("seq").collect()]
        assert content == "".join(t + "\n" for t in texts)


def test_layout_names_and_shards(spark):
    rows = placed(spark).collect()
    assert {r.destination for r in rows} >= {"hot/2025/03/09/23", "co1/2025/03/09/23", "notIdentified",
                                             "pretty/2025/03/01/00", "c o+é/2025/03/09/23"}
    per_folder = Counter()
    for r in rows:
        assert r.file_name.startswith(r.destination + "/part-") and ":" not in r.file_name[len(r.destination):]
        assert r.file_name.endswith(f"-{r.shard:05d}-of-00003.jsonl")
        per_folder[(r.destination, r.window_start, r.shard)] += 1
    shards_per_folder = Counter((d, w) for d, w, _ in per_folder)
    assert max(shards_per_folder.values()) <= 3 and shards_per_folder[("hot/2025/03/09/23", rows[0].window_start)] > 1
    # an old payload lands in its own hour's folder but in the arrival day's window
    pretty = [r for r in rows if r.destination.startswith("pretty/")][0]
    assert pretty.window_start == dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)


def test_reruns_replace_their_slice_and_slices_add_up(spark, scratch_dir):
    rows = placed(spark)
    root = os.path.join(scratch_dir, "archive")

    def stored():
        return Counter((r.destination, r.seq) for r in read_archive(spark, root).collect())

    def expected(*conditions):
        return sum((Counter((r.destination, r.seq) for r in rows.where(c).collect()) for c in conditions), Counter())

    write_archive(rows.where("seq <= 20"), root, "first")
    write_archive(rows.where("seq > 20"), root, "second")  # the same window and folders
    assert stored() == expected("true")
    write_archive(rows.where("seq = 5"), root, "first")  # a rerun with fewer messages
    assert stored() == expected("seq = 5", "seq > 20")
    write_archive(rows.where("false"), root, "first")
    assert stored() == expected("seq > 20")


def test_manifest_and_reports(spark):
    rows = placed(spark)
    man = {(r.destination): (r.messages, r.bytes, r.files) for r in archive_manifest(rows).collect()}
    hot = man["hot/2025/03/09/23"]
    assert hot[0] == 32 and 1 <= hot[2] <= 3 and hot[1] == 32 * (len(payload("hot").encode()) + 1)
    late = {r.seq for r in late_arrivals(rows).collect()}
    assert 1 in late  # payload on 9 March, arrival on 10 March
    shares = {r.company: r.approx_share for r in hot_companies(rows).collect()}
    assert shares["hot"] > 0.5


def test_index_is_written_in_parts(monkeypatch, scratch_dir):
    """The writer flushes its offset index in parts; every entry still locates its message."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    import eventflow.sinks.archive as archive_sink

    monkeypatch.setattr(archive_sink, "INDEX_PART_ROWS", 3)
    n = 50
    names = sorted(f"c{i % 7}/part-{i % 3:05d}.jsonl" for i in range(n))

    def batches():
        for lo in range(0, n, 8):
            hi = min(n, lo + 8)
            yield pa.record_batch({
                "file_name": pa.array(names[lo:hi]), "destination": pa.array(["d"] * (hi - lo)),
                "window_start": pa.array([dt.datetime(2025, 3, 1)] * (hi - lo), pa.timestamp("us")),
                "seq": pa.array(range(lo, hi), pa.int64()), "slice": pa.array(["all"] * (hi - lo)),
                "text": pa.array([f"m{i}\nsecond line" for i in range(lo, hi)])})

    root = os.path.join(scratch_dir, "archive")
    archive_sink.ArchiveWriter(root, "v1").write(batches())
    index_dir = os.path.join(root, "_index", "version=v1")
    parts = [f for f in os.listdir(index_dir) if f.endswith(".parquet")]
    index = pa.concat_tables([pq.read_table(os.path.join(index_dir, f)) for f in parts]).to_pylist()
    assert len(parts) > 1 and sorted(r["seq"] for r in index) == list(range(n))
    for r in index:
        with open(os.path.join(root, r["file_name"]), "rb") as file:
            content = file.read()
        text = content[r["byte_offset"]:r["byte_offset"] + r["byte_length"]].decode("utf-8")
        assert text == f"m{r['seq']}\nsecond line"


def test_small_files_merge_without_losing_lines(spark, scratch_dir):
    day = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    schema = "path STRING, window_start TIMESTAMP, value STRING"
    texts = {f"co/2025/03/10/01/part-w{n:02d}-a1-00000-of-00003.jsonl": f"{n}\n\n same \n" for n in range(20)}
    texts |= {
        "co/2025/03/10/01/part-w00-a10-00000-of-00003.jsonl": "tenth attempt\ncut",  # replaces a1 and a9
        "co/2025/03/10/01/part-w00-a9-00000-of-00003.jsonl": "ninth attempt\n",
        "notIdentified/part-a1-b.jsonl": "", "notIdentified/part-a1-c.jsonl": "\n", "notIdentified/odd": "no attempt",
    }
    files = spark.createDataFrame([(f"/archive/{path}", day, text) for path, text in texts.items()], schema)
    root = os.path.join(scratch_dir, "merged")

    def lines():
        return Counter((r.destination, r.text) for r in read_archive(spark, root).collect())

    company = "co/2025/03/10/01"
    expected = Counter([(company, "tenth attempt"), (company, "cut"), ("notIdentified", ""), ("notIdentified", "no attempt")])
    expected += Counter({(company, ""): 19, (company, " same "): 19}) + Counter((company, str(n)) for n in range(1, 20))
    for _ in range(2):
        compact_files(files, "/archive/", root, "all")
        assert lines() == expected
        names = read_archive(spark, root).select("destination", "file_name").distinct().groupBy("destination").count()
        assert all(row["count"] <= 3 for row in names.collect())

    # a merge that fails leaves the merged files as they were
    broken = files.unionByName(spark.createDataFrame([("/archive/co/unreadable", day, None)], schema))
    with pytest.raises(Exception, match="without text"):
        compact_files(broken, "/archive", root, "all")
    assert lines() == expected
    compact_files(files.limit(0), "/archive", root, "all")
    assert not lines()


def test_folders_are_read_by_their_index(spark, scratch_dir):
    from pathlib import Path

    rows = spark.range(600).select(
        (F.col("id") % 200).cast("string").alias("company"), F.lit(None).cast("string").alias("hour"),
        F.lit(dt.date(2025, 3, 10)).alias("day"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    keys = ["company", "hour", "day"]
    write_folders(rows.limit(0), scratch_dir, keys, "feed", F.lit(0))
    assert read_folders(spark, scratch_dir, rows.schema, keys).count() == 0
    write_folders(rows, scratch_dir, keys, "feed", F.crc32(F.col("text")) % 4)
    back = read_folders(spark, scratch_dir, rows.schema, keys)
    assert multiset(back.collect()) == multiset(rows.fillna("").collect())
    files = [path for path in Path(scratch_dir).rglob("part-*.parquet") if "company=" in str(path)]
    assert len({path.parent for path in files}) == 200
    # Spark's driver lists the tasks' indexes and the commits, not the folders.
    assert not any("company=" in name for name in back.inputFiles())
    # Files of other folders stay closed: here they are spoiled on purpose.
    for path in files:
        if "company=7/" not in str(path):
            path.write_text("no Parquet")
    assert sorted(row.text for row in back.where("company = '7'").collect()) == ["text 207", "text 407", "text 7"]
