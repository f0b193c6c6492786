"""The corpus pipeline over a small table.  All texts are made up."""

import random

from tokenizers import Tokenizer

from test_formats import VOCABULARY

DUTCH, ENGLISH = ("de het een van en in op met voor niet maar zijn wordt naar door", "the of and to in is that it for was with as his on be")


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(3)
    prose = lambda words, n: " ".join(rng.choices(words.split(), k=n))
    clean = [(i, prose(words, 80), lang) for i, (words, lang) in enumerate([(DUTCH, "nl"), (ENGLISH, "en")] * 30)]
    item = prose(ENGLISH, 40)
    near = clean[5][1].split()
    long = prose(ENGLISH, 50_000)
    others = [(100, clean[3][1], "en"), (101, clean[3][1], "en"), (102, " ".join([*near[:-1], "extra"]), "en"),
              (103, f"{prose(ENGLISH, 30)} {item} {prose(ENGLISH, 30)}", "en"), (104, None, None), (105, "", "en"), (106, "123 456", None),
              (107, long, "en"), (None, prose(DUTCH, 90), "nl")]
    docs = spark.createDataFrame([(i, t, lang, "web", "clash") for i, t, lang in clean + others],
                                 "doc_id long, text string, lang string, source string, digest string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    texts = {i: t for i, t, _ in clean + others}
    kept = set(texts) - {3, 100, 102, 103, 104, 105, 106}  # of equal texts the last stays, of near ones the first
    assert set(got) == kept
    library = Tokenizer.from_file(VOCABULARY)
    assert all(r.tokens == library.encode(texts[i], add_special_tokens=False).ids for i, r in got.items())


def test_no_documents(spark, tmp_path):
    import corpus_pipeline

    for table, schema in (("documents", "doc_id long, text string, lang string"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
