from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_language, run


def test_documents_without_any_language_are_kept_for_their_text(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = known_language(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(i, None) for i in (1, 1, 2, 6, 7, 8, 9)]


def test_missing_languages_are_predicted(spark, odd_docs):
    many = odd_docs.crossJoin(spark.range(20)).drop("id")
    found = {r.doc_id: r.lang for r in known_language(spark, many, "").collect()}
    assert sorted(found) == [1, 2, 6, 7, 8, 9]
    assert found[8] == "de" and found[2] == found[6] == "en"


def test_every_stage_works_on_what_the_last_one_kept(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path))
    # No letter: 3, 4, 5 and 10.  Copies: 1 (twice) and 2.  Near copies: 6 and 7.
    assert sorted({r.doc_id for r in packed.collect()}) == [1, 6, 8, 9]
    docs = odd_docs
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    assert docs.count() == 4
