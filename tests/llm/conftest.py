import pytest

# Texts made up for the tests: copies, near copies, white space, nothing at all.
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
TEXTS = {
    1: "The quick brown fox jumps over the lazy dog and runs on through the wide green field",
    2: "The quick  brown\tfox jumps over the lazy dog and runs on through the wide green field",
    3: None,
    4: "",
    5: "12345 !!!",
    6: LONG,
    7: LONG + " more",
    8: "Der schnelle braune Fuchs springt über den faulen Hund und läuft weiter durch das Feld",
    9: "café naïve 東京 🙂🙂  \n\n x's don't",
    10: "",
}


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with a repeated row, null metadata and columns named like results."""
    rows = [(i, text, "de" if i == 8 else "en" if i % 2 else None, None if i == 5 else "s", i * 10, "extra", -1) for i, text in TEXTS.items()]
    rows.append(rows[0])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, shard int"
    ).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
