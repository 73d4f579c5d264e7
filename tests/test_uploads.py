"""Files received in parts: each is loaded once, whole, however its parts arrive."""

import datetime as dt
import random

from petmart.model import RAW_COLUMNS
from petmart.sources import landing
from petmart.streaming import sources, uploads


def csv(records):
    return "\n".join([",".join(RAW_COLUMNS), *records])


def record(number, text):
    return f"{number},{text}" + "," * (len(RAW_COLUMNS) - 2)


FILES = {
    "up/a.csv": csv([record(1, "Ann"), record(2, '"two\nlines, ""quoted"""'), "3,short", record(4, "Éva")]) + "\n",
    "up/b.csv": csv([record(1, "Bo"), record(2, '""')]),  # no line feed at the end
    "up/c.csv": csv([record(i, "Cy") for i in range(9)]) + "\n",
}


def parts_of(name, size):
    text = FILES[name]
    cut = [text[i:i + size] for i in range(0, len(text), size)]
    return [(name, i, i == len(cut), part) for i, part in enumerate(cut, start=1)]


def test_uploads_are_loaded_whole_after_any_restart(spark, scratch):
    parts = parts_of("up/a.csv", 400) + parts_of("up/b.csv", 700) + parts_of("up/c.csv", 500)[:-2] + parts_of("up/c.csv", 500)[-1:]
    random.Random(3).shuffle(parts)
    parts.insert(4, (*parts[0][:3], "sent again with another text"))
    parts.append((*parts[1][:3], "sent again after the file was loaded"))
    folders = uploads.UploadFolders(f"{scratch}/ingest")
    # Every batch is one to three parts, and the job is started anew for each.
    for start in range(0, len(parts), 3):
        rows = [(start + i, n, p, last, dt.datetime(2025, 1, 1, 0, start + i), t) for i, (n, p, last, t) in enumerate(parts[start:start + 3])]
        spark.createDataFrame(rows, sources.PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        uploads.start_upload_ingest(sources.upload_parts_stream(spark, f"{scratch}/landing"), folders).awaitTermination()

    lines = [(n, dt.datetime(2025, 1, 1), i, line) for n in ("up/a.csv", "up/b.csv")
             for i, line in enumerate(FILES[n].removesuffix("\n").split("\n"), start=1)]
    parsed = landing.parsed_records(spark.createDataFrame(lines, "file_name string, arrived_at timestamp, line_no long, line string"))
    good = parsed.where("well_formed")
    expected = {tuple(r) for r in good.select("file_name", "record_no", *landing.as_raw_columns(good)).collect()}
    got = [tuple(r) for r in uploads.uploaded_records(spark, folders).collect()]
    assert len(got) == 5 and set(got) == expected
    assert [(r.file_name, r.first_line, r.raw_text) for r in uploads.quarantined_records(spark, folders).collect()] == [("up/a.csv", 5, "3,short")]
    assert [r.file_name for r in uploads.unfinished_uploads(spark, folders).collect()] == ["up/c.csv"]


def test_a_replayed_batch_changes_nothing(spark, scratch):
    folders = uploads.UploadFolders(f"{scratch}/ingest")
    empty = spark.createDataFrame([], sources.PARTS_SCHEMA)
    empty.write.parquet(f"{scratch}/landing")
    uploads.start_upload_ingest(sources.upload_parts_stream(spark, f"{scratch}/landing"), folders).awaitTermination()
    halves = parts_of("up/b.csv", 800)
    for batch, (name, number, last, text) in enumerate(halves):
        rows = spark.createDataFrame([(batch, name, number, last, dt.datetime(2025, 1, 1), text)], sources.PARTS_SCHEMA)
        for _ in range(2):
            uploads.ingest_parts(rows, batch + 1, folders)
    assert uploads.uploaded_records(spark, folders).count() == 2
