"""The corpus pipeline on documents with one planted case for each stage; all texts are made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from ledgerline.session import fresh_dir


def test_each_stage_takes_out_its_cases(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    own = draw(120)
    last = docs.agg({"doc_id": "max"}).first()[0]
    item = min((r.text for r in items.collect() if len(r.text.split()) >= 12), key=len)
    planted = {
        "clean": own,
        "near copy": own + " more",
        "repeated line": f"{draw(80)}\n{own}",
        "leak": f"{draw(90)} {item} {draw(90)}",
        "no text": None,
    }
    ids = {name: last + i for i, name in enumerate(planted, 1)}
    rows = spark.createDataFrame([(ids[n], t, "en", "made up", len(t or ""), 5) for n, t in planted.items()], "doc_id long, text string, lang string, source string, n_chars long, n_removed int")
    root = fresh_dir(spark, "pipeline-test")
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")
    items.write.parquet(f"{root}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{root}/labels.parquet")

    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{root}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{root}/{name.replace(' ', '_')}")
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert len(left[name]) == docs.count() and (name == "tokens" or docs.columns == columns)
    after_lines = left["repeated lines"]
    assert ids["near copy"] not in after_lines or after_lines[ids["near copy"]].text == ""
    assert after_lines[ids["repeated line"]].text == planted["repeated line"].split("\n")[0]
    assert after_lines[ids["clean"]].n_removed == 5
    assert ids["leak"] in left["near duplicates"] and ids["leak"] not in left["benchmark items"]
    toxic = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & set(left["toxicity"])) < 0.5 * len(toxic)  # few labels to learn from
    assert {ids["clean"], ids["repeated line"], ids["no text"]} <= set(left["tokens"])
    assert left["tokens"][ids["clean"]].n_tokens > 100
