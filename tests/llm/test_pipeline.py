"""The whole pipeline over a small made-up corpus."""

import random

import corpus_pipeline

WORDS = {"aa": ["lorem", "ipsum", "dolor", "amet", "elit", "magna"], "bb": ["kvazhe", "tri", "pokud", "jsem", "nebo", "vlak"]}


def _sentences(words, seed):
    pick = random.Random(seed)
    return " ".join(" ".join(pick.choice(words) + str(pick.randint(0, 99)) for _ in range(9)).capitalize() + "." for _ in range(5))


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    good = [(i, _sentences(WORDS[lang], i), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    copies = [(100 + i, text, lang) for i, text, lang in good[:10]]
    poor = [(200, None, "aa"), (201, "", "bb"), (202, "12 34", None), (203, "lorem ipsum", "aa"), (204, "lorem ipsum " * 60, "aa")]
    docs = spark.createDataFrame(good + copies + poor, "doc_id long, text string, lang string").selectExpr(
        "*", "'s' AS source", "length(text) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 4)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in rows}) == list(range(80))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
