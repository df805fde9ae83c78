"""Small document tables with odd rows; all texts are made up for the tests."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, text_sha256 string, shard string"

LONG = " ".join(f"word{n % 977} and{n % 13}" for n in range(40_000))
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "The quick  brown fox\njumps over <|endoftext|> the lazy dog 12 345,6 naïve café   x",
    "", None, None, "   ", "a", "日本語のテキスト です。 more words", "it's we'll  they've \t\n done  ", LONG, LONG, "é" * 3000,
]


def documents(spark, texts=None, repeats=1):
    """One row per text; extra columns clash with names that operators add."""
    texts = TEXTS if texts is None else texts
    rows = [(n, text, "en", "s", len(text or ""), "x", "y", "z") for n, text in enumerate(texts)] * repeats
    return spark.createDataFrame(rows, SCHEMA)
