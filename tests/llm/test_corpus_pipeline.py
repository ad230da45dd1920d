"""The whole corpus pipeline: planted texts go, clean ones stay.  All texts are made up for the test."""

import corpus_pipeline
from tests.llm.test_toxicity import corpus

ITEM = "Anna buys 12 apples and 3 pears for Bert. How many apples does Anna keep if Bert takes 3 of them?"


def test_each_stage_takes_out_its_own_texts(spark, tmp_path):
    rows, marks = corpus()
    texts = {i: text for i, text, *_ in rows}
    clean, toxic = ({i for i, label in marks if label == wanted} for wanted in (0, 1))
    first, second, third = sorted(clean)[:3]
    near = texts[second].split()
    near[60] = "changed"
    planted = {
        1001: texts[first].replace(" ", "\n"),  # equal but for white space, and as long: the smaller identifier stays
        1002: " ".join(near),
        1003: f"{texts[third][:300]} {ITEM}",
        1004: None,
        1005: "",
    }
    docs = [(i, text, "en", "web", len(text or "")) for i, text in (texts | planted).items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    kept = set(ids)
    assert len(kept) == len(ids)
    assert kept & planted.keys() == {1004}
    assert len(kept & clean) >= 0.99 * len(clean) and {first, second, third} <= kept
    assert len(kept & toxic) <= 0.05 * len(toxic)
