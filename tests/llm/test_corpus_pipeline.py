import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    words = [a + b for a in "ba ce di fo gu".split() for b in "lan mer sit tok vul".split()]

    def prose(n=80):
        return " ".join(rng.choices(words, k=n))

    item, shared, base = prose(30), "This line stands in many documents of the corpus.", prose(200)
    # Mild insults, made up for the test, stand for toxic text.
    texts = {i: prose() + (" grumblehead" + prose(5) + " grumblehead") * (i % 3 == 0) for i in range(120)}
    texts |= {200: f"{shared}\n{prose()}", 201: f"{shared}\n{prose()}", 202: base, 203: base + " end", 204: prose() + " " + item, 205: None}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept[name] = docs
    clean = {i for i in texts if i >= 120 or i % 3}
    ids = {name: {r.doc_id for r in frame.select("doc_id").collect()} for name, frame in kept.items()}
    assert ids["toxicity"] == ids["line dedup"] == clean
    assert kept["line dedup"].where(F.col("text").contains(shared)).count() == 1
    assert ids["near duplicates"] == clean - {203}
    assert ids["benchmark leaks"] == ids["packing"] == clean - {203, 204}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept["packing"].count()
