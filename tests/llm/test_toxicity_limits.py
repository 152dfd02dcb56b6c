"""The bounds on voters and hits do not decide what the toxicity model says."""

from gwasforge.llm import toxicity


def test_wider_limits_change_few_predictions(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    usual, wide = toxicity.train(docs, labels), toxicity.train(docs, labels, max_voters=2000, max_hits=1000)
    assert len(wide.weights) >= len(usual.weights)
    texts = docs.join(labels.where(toxicity.held_out(labels.doc_id) & labels.toxic.isNotNull()), "doc_id").select("text", "toxic").toPandas()
    marks = texts["toxic"].to_numpy() == 1
    says = {name: model.score(texts["text"].tolist()) >= 0.5 for name, model in (("usual", usual), ("wide", wide))}
    assert (says["usual"] != says["wide"]).mean() <= 0.01
    assert (says["usual"] == marks).mean() >= (says["wide"] == marks).mean() - 0.005
