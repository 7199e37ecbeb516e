"""Small tables of documents."""

SCHEMA = "doc_id long, text string, lang string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], SCHEMA)


def words(text):
    """Words as runs of characters other than space and U+0009 to U+000D."""
    return [w.decode() for w in (text or "").encode().split()]
