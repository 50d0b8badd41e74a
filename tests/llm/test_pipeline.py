"""The corpus pipeline over a few made-up documents, odd ones included."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from logwarden.session import staged_tables

ENGLISH = "the rain fell over the quiet hills and nobody in the small town minded it very much at all that day"
GERMAN = "der regen fiel auf die stillen berge und niemand in der kleinen stadt hat sich an diesem tag daran gestört"


def documents():
    rows = []
    for i in range(60):
        for lang, text in (("en", ENGLISH), ("de", GERMAN)):
            words = text.split()
            rows.append((len(rows), " ".join(words[i % 7 :] + words[: i % 7] + [f"{lang}{i}x{k}" for k in range(9)]), lang))
    rows += [(500, rows[0][1], "en"), (501, rows[0][1] + " ", None), (502, None, "en"), (503, "", None), (504, "½ ² 123", "de")]
    rows += [(505, " ".join([ENGLISH] * 400), "en"), (506, f"{ENGLISH} password = hunter2hunter2", "en"), (507, rows[2][1] * 3 + " more", None)]
    return rows


def test_all_stages(spark, scratch_dir):
    table = spark.createDataFrame(documents(), "doc_id long, text string, lang string").selectExpr("*", "'own' AS bucket", "1L AS row_no")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        after = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "packing":
            assert after.columns == docs.columns and after.count() <= docs.count()
        seen.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    language, exact, near, secrets, packed = seen
    assert language.isdisjoint({502, 503, 504}) and 505 in language
    assert not {500, 501} <= exact and near <= exact and secrets == near == packed
    masked = spark.read.parquet(f"{scratch_dir}/secrets").filter("doc_id = 506").first()
    assert masked is None or "hunter2hunter2" not in masked.text
    for sequence in docs.groupBy("sequence_id").agg({"length": "sum"}).collect():
        assert sequence[1] <= 1024
    assert np.sum([r.length for r in docs.collect()]) > 0
    # Only the last stage's own tables are left of those that stages made.
    assert not [p for p in staged_tables() if "near-" in p and os.path.isdir(p.removeprefix("file:"))]
