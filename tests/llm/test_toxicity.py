"""Group names that the toxicity classifier swaps, on made-up sentences."""

from vecframe.llm import toxicity


def test_group_names_of_each_language_are_swapped():
    terms = [t for kind in toxicity.IDENTITY_TERMS for t in kind]
    assert len(terms) == len(set(terms))
    for text, other in [("Die Juden feiern.", "die buddhisten feiern."), ("Les femmes lisent.", "les hommes lisent."), ("Los judíos leen.", "los hindúes leen.")]:
        assert toxicity.swapped_sentences(text) == [(text[:-1].lower(), other[:-1])]


def test_own_terms_reach_the_fit(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, terms: seen.append((texts, labels, terms)))
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    toxicity.fit_on_documents(docs, labels, terms=(("kvinnor", "män"),))
    assert seen == [(["a", "b"], [1, 0], (("kvinnor", "män"),))]
