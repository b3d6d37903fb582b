"""The documents here, their credentials included, are made up for the test."""

import random

import corpus_pipeline

WORDS = {"en": "the of and house river walk stone bright garden window".split(), "de": "der und straße über schön müde garten fenster".split()}


def prose(lang, seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "en", "er"]) for _ in range(n))


def test_stages_keep_clean_documents_and_no_others(spark, out_dir):
    passage = "seven quick foxes measured the old harbour wall before noon today"
    texts = [(prose("en", i), "en") for i in range(20)] + [(prose("de", i), "de") for i in range(20)]
    texts += [(texts[0][0], "en"), (prose("en", 90) + " " + passage, "en"), ("1234 5678", "en"), (None, None),
              (prose("en", 91) + " password=hunter22 end", "en")]
    docs = [(i, text, lang, "src0", len(text or "")) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    kept = spark.read.parquet(f"{out_dir}/documents.parquet")
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, out_dir)
        assert kept.columns == columns, name
    masked = {r.doc_id: r for r in kept.collect()}
    assert masked[44].text.endswith(" [SECRET] end") and masked[44].n_chars == len(masked[44].text)

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert len(rows) == 41 and {*range(1, 40), 44} < rows.keys() and len({0, 40} & rows.keys()) == 1
    assert all(r.decodes and r.n_tokens == len(r.ids) > 0 for r in rows.values())
