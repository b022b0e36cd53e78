"""Corpus queries on small made-up tables, with labels and texts that say little."""

from __future__ import annotations

import pytest

from reelpulse.llm import language_codes, queries


@pytest.mark.parametrize(("quality", "predicted"), [(0, 0), (1, 1), (None, 1)])
def test_labels_of_one_kind_decide_every_document(spark, tmp_path, quality, predicted):
    spark.createDataFrame([(i, f"text {i}") for i in range(12)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, quality) for i in range(12)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = queries.document_quality(spark, str(tmp_path)).collect()
    assert len(found) == 12 and {row.predicted for row in found} == {predicted}


def test_signs_are_no_letters(spark):
    texts = [(1, "½ ² ① Ⅷ 12"), (2, "½ a"), (3, None), (4, "")]
    made = [(10 + i, text, lang) for i, (text, lang) in enumerate([("the cat and a dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    model = language_codes.fit(spark.createDataFrame(made, "doc_id int, text string, lang string"))
    found = language_codes.predict(spark.createDataFrame(texts, "doc_id int, text string"), model)
    assert {row.doc_id for row in found.collect() if row.lang_pred == "und"} == {1, 3, 4}
