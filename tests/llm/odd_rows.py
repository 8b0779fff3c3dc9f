"""Small document tables with the rows that real collections surprise with."""

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score double, row long, key string, size int"
WORDS = "the river runs past old stone houses where people talk about weather bread and music every single day".split()


def documents(spark, texts):
    """Documents with ids from 0, and further columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 3}" if i % 5 else None, len(t or ""), 0.5, 1, "k", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_documents(spark):
    """Null, empty and very long texts, white space only, repeated rows, and characters beyond the first plane."""
    long_text = " ".join(WORDS * 3000)
    return documents(spark, [None, "", " \t\n ", long_text, long_text + " end", "\U0001f600 é ß", "a  b\n\nc", "a b c", "x" * 50_000]).union(
        documents(spark, [None, ""])
    )


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
