"""Page bodies are large, so jobs may hold only a few of them at a time."""

import os
from collections import Counter

from pyspark.sql import functions as F

from studylens.operators import document_shape
from studylens.schemas import STUDY_PAGES
from studylens.sources import pages as pg
from studylens.streaming import ingest as stream_ingest
from studylens.streaming import monitors


def landed(spark, count, letters):
    body = F.concat(F.lit('{"studies": [{"text": "'), F.repeat(F.lit("x"), F.lit(letters)), F.lit('"}]}'))
    made = spark.range(0, count, 1, 1).select(F.lit(1).alias("run_id"), F.col("id").alias("page_no"), F.current_timestamp().alias("landed_at"),
                                              body.alias("body"))
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STUDY_PAGES])


def test_streams_read_few_pages_at_once(spark, tmp_path, monkeypatch):
    before, seen = spark.conf.get(pg.BATCH_ROWS), []
    landed(spark, 5, 10).write.parquet(f"{tmp_path}/landing")
    parse = stream_ingest.ingest.parsed_rows

    def parsed(batch):
        seen.append(int(batch.sparkSession.conf.get(pg.BATCH_ROWS)))
        return parse(batch)

    monkeypatch.setattr(stream_ingest.ingest, "parsed_rows", parsed)
    stream_ingest.store_new_pages(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    log = monitors.log_updates

    def logged(path):
        handle = log(path)
        return lambda batch, epoch: (seen.append(int(batch.sparkSession.conf.get(pg.BATCH_ROWS))), handle(batch, epoch))

    monkeypatch.setattr(monitors, "log_updates", logged)
    assert monitors.page_landing_monitor(spark, f"{tmp_path}/landing", f"{tmp_path}/monitor").first()["n_pages"] == 5
    assert len(seen) == 2 and max(seen) <= 100
    assert spark.conf.get(pg.BATCH_ROWS) == before


def test_profile_holds_few_pages_in_python(spark, monkeypatch):
    def megabytes(_):
        with open("/proc/self/statm") as f:
            return Counter({(str(int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20), "number"): 1})

    monkeypatch.setattr(document_shape, "value_types", megabytes)
    # Another environment gets new Python workers, which hold nothing from earlier jobs.
    monkeypatch.setitem(spark.sparkContext.environment, "STUDYLENS_TEST", "page memory")
    found = document_shape.document_shape_profile(landed(spark, 80, 3_000_000)).collect()
    assert sum(r["n_values"] for r in found) == 80
    assert max(int(r["path"]) for r in found) < 120
