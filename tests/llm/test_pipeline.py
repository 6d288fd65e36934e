"""The corpus pipeline on small documents made up for the test: what each stage takes out, and empty tables."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_operators import ITEM, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def folder(spark, path, rows):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_its_own(spark, scratch):
    clean = [(i, prose(i, 150), "web" if i % 2 else None) for i in range(10, 30)]
    leak = prose(40, 90) + " " + ITEM + " " + prose(41, 70)
    copies = [(5, clean[0][1], "web"), (6, clean[0][1], "books")]
    rows = [(1, None, "web"), (2, "", None), (3, "too short", "web"), (4, leak, "web"), *copies, *clean]
    path = folder(spark, scratch, rows)
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    others = set(range(11, 30))
    assert left["quality rules"] == sorted({4, 5, 6, 10} | others)
    kept = set(left["near duplicates"])
    assert len(kept & {5, 6, 10}) == 1 and kept - {5, 6, 10} == others | {4}
    assert set(left["benchmark decontamination"]) == kept - {4}
    assert set(left["source mix"]) <= kept - {4}

    from tokenizers import Tokenizer
    tokenizer, texts = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), {i: t for i, t, _ in rows}
    result, at = sorted(corpus_pipeline.run(spark, path).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in result] == left["source mix"]
    for r in result:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        at += len(ids)


def test_tables_without_anything_to_keep(spark, scratch):
    for name, rows in (("none", []), ("nulls", [(1, None, None), (2, None, None)])):
        assert corpus_pipeline.run(spark, folder(spark, f"{scratch}/{name}", rows)).collect() == []
