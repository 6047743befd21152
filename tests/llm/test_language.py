from clickforge.llm import jobs, tables
from clickforge.llm.language import fit_language_model
from clickforge.llm.sgd import sample_per_class
from tests.llm import samples

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = tables.read(spark, medium_dir, tables.DOCUMENTS).select(
        "doc_id", "lang"
    )
    predictions_pdf = (
        jobs.detect_languages(spark, medium_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    is_correct = held_out_pdf.lang == held_out_pdf.lang_pred
    assert (
        len(predictions_pdf) == labels_df.count()
        and predictions_pdf.score.between(0, 1).all()
    )
    assert is_correct.mean() > 0.97
    assert abs(held_out_pdf.score.mean() - is_correct.mean()) < 0.03
    assert (
        is_correct[~held_out_pdf.rejected].mean() >= is_correct.mean()
        and held_out_pdf.rejected.mean() < 0.05
    )


def test_handles_edge_case_texts_and_unknown_scripts(spark, small_dir):
    documents_df = tables.read(spark, small_dir, tables.DOCUMENTS).select(
        "text", "lang"
    )
    edge_cases_df = spark.createDataFrame(
        [(None, "xx"), ("123", "xx"), ("no language", None)] * 2, LABELLED_SCHEMA
    )
    train_df = documents_df.union(edge_cases_df).selectExpr(
        "*", "1 AS target", "2 AS place"
    )
    model = fit_language_model(train_df)
    assert model.languages == ("de", "en", "es", "fr")
    assert (
        fit_language_model(train_df.repartition(5)).parameters == model.parameters
    ).all()

    cyrillic_text = "это предложение написано на другом языке"
    texts = [*samples.EDGE_CASE_TEXTS, cyrillic_text, "der die und " * 200_000]
    predictions = dict(
        zip(texts, samples.apply_column_function(spark, texts, model.predict))
    )
    for text, prediction in predictions.items():
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            prediction.lang in model.languages
            if has_letter
            else prediction == ("und", 0, True)
        )
    assert predictions[cyrillic_text].rejected and predictions[texts[-1]].lang == "de"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert samples.apply_column_function(spark, ["word"], model.predict) == [
        ("und", 0, True)
    ]
    assert samples.apply_column_function(spark, [], model.predict) == []


def test_sample_per_class_caps_size_and_keeps_rare_classes(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 3, 0, if(id > 9, 1, NULL)) AS kind"
    )
    sample_df = sample_per_class(df.union(df), "kind", "id", 50)
    counts = dict(sample_df.groupBy("kind").count().collect())
    assert counts.keys() == {0, 1} and counts[0] == 3 and 30 < counts[1] <= 50
