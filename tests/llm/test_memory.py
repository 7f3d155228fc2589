"""Tests that Python workers limit memory use during processing and release memory afterwards."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from floatframe.llm import arrays, language, memory


def test_memory_is_released_before_and_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("release"))
    for _ in arrays.rebatch_by_text_size(
        [pa.record_batch({"text": ["some words"]})] * 2
    ):
        events.append("work")
    assert events == ["release", "work", "release", "work", "release"]


def test_language_detection_limits_batches_to_one_megabyte(spark, monkeypatch):
    original_label_texts = language.label_texts

    def label_with_size_limit(model, texts):
        if pc.sum(pc.binary_length(texts)).as_py() > 2**20:
            raise MemoryError("too much text at once")
        return original_label_texts(model, texts)

    monkeypatch.setattr(language, "label_texts", label_with_size_limit)
    model = language.fit_language_model(
        pa.table({"text": ["some words"], "label": ["en"]}), steps=1
    )
    texts_df = spark.range(0, 300, 1, 1).select(
        repeat(lit("some words "), 1000).alias("text")
    )
    predictions_df = texts_df.select(language.detect_language("text", model)["lang"])
    assert [lang for (lang,) in predictions_df.collect()] == ["en"] * 300
