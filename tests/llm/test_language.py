"""Languages learned from a table, on made-up texts."""

import random

import numpy as np

from vecframe.llm import language


def test_rare_languages_are_learned(spark):
    rng = random.Random(9)
    words = {"aa": "the and of house water".split(), "bb": "der und das haus wasser".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa"] * 3000 + ["bb"] * 3)]
    docs = spark.createDataFrame([*rows, (5000, "12", "aa"), (5001, None, "aa"), (5002, "zzz", None)], "doc_id long, text string, lang string")
    model = language.fit_on_documents(docs, limit=50)
    assert model.predict("das wasser und der")[0] == "bb" and model.predict("the water and of")[0] == "aa"
    having = sum((language.counts(t) > 0).astype(int) for _, t, _ in rows)
    assert np.allclose(model.rarity, language.idf(len(rows), having))
