import base64
import math
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cellcast.llm import byte_bpe, katz, language_id
from cellcast.llm.token_files import document_token_counts
from tests.llm.conftest import TEXTS

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    texts = {**TEXTS, 20: "a" * 300, 21: " \t\n  　 x \x1c\x85y", 22: "<|endoftext|>"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = byte_bpe.encode_and_decode(docs, ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_token_counts_across_blocks_and_files(spark, tmp_path):
    sizes = [[3, 0, 10, 1], [25], [0, 0, 4]]
    for i, own in enumerate(sizes):
        ids = np.concatenate([np.append(np.full(n, 7), 99) for n in own])
        # The second file's last document has no end mark.
        (ids[:-1] if i == 1 else ids).astype("<u2").tofile(tmp_path / f"{i}.bin")
    (tmp_path / "empty.bin").touch()
    for block in (1, 4, 1000):
        found = document_token_counts(spark, str(tmp_path), 99, block=block).orderBy("file", "slot").collect()
        assert [r.n_tokens for r in found] == [n for own in sizes for n in own]
        assert [r.slot for r in found] == [i for own in sizes for i in range(len(own))]


@pytest.fixture(scope="module")
def model_rows(spark):
    docs = spark.createDataFrame([(i, f"the cat {'sat' if i % 3 else 'ran'} on the mat {i % 7}") for i in range(60)] + [(60, None)], "doc_id long, text string")
    return docs, katz.fit(katz.tokens(docs, 3, F.col("doc_id")), 3)


def test_probabilities_after_a_history_add_up_to_one(spark, model_rows):
    docs, model = model_rows
    words = sorted({w for r in docs.collect() for w in (r.text or "").split()}) + ["", "never-seen"]
    for history in (["the", "cat"], ["on", "the"], ["never", "seen"], ["", ""]):
        lines = spark.createDataFrame([(i, [*history, w]) for i, w in enumerate(words)], "n long, line array<string>")
        h = F.transform("line", lambda w: F.xxhash64(w))
        rows = lines.select("n", h.alias("h")).select(
            "n", F.col("h")[2].alias("g1"), F.xxhash64(F.col("h")[1]).alias("h2"), F.xxhash64(F.col("h")[1], F.col("h")[0]).alias("h3"),
        )
        assert sum(r.p for r in model.with_probability(rows).collect()) == pytest.approx(1, abs=1e-9)


def test_base_scores_and_held_out_gain(spark):
    docs = spark.createDataFrame([(i, f"The cat {'sat' if i % 3 else 'ran'} on the mat") for i in range(80)] + [(80, None), (81, " ")], "doc_id long, text string")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    rows = {r.doc_id: r for r in katz.score_documents(docs, held).collect()}
    texts = {r.doc_id: re.findall(r"\S+", (r.text or "").lower()) + [""] for r in docs.collect()}
    seen = [w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t]
    for i, text in texts.items():
        base = sum(math.log10((seen.count(w) + 0.1) / (len(seen) + 0.1 * (len(set(seen)) + 1))) for w in text)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(text) and rows[i].train_tokens == len(seen)
    out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_languages_are_told_apart_on_held_out_texts(spark, odd_docs):
    words = {"en": "the and of with thing over under house", "de": "der und von mit über unter haus schön", "fr": "le et de avec chose sur maison été"}
    rng = np.random.default_rng(1)
    rows = [(i, lang, " ".join(rng.choice(text.split(), 12))) for i in range(60) for lang, text in words.items()]
    docs = spark.createDataFrame([(n, *r[1:], r[0]) for n, r in enumerate(rows)], "doc_id long, lang string, text string, i int")
    model = language_id.fit(docs.where("i < 40"))
    found = docs.where("i >= 40").select("lang", language_id.language(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang_pred for r in found]) >= 0.95
    odd = {r.doc_id: r.found for r in odd_docs.select("doc_id", language_id.language(F.col("text"), model).alias("found")).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (3, 4, 5, 10)) and odd[8].lang_pred == "de"
    nothing = language_id.fit(docs.where("false"))
    assert docs.limit(1).select(language_id.language(F.col("text"), nothing).alias("found")).first().found.lang_pred == "und"


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 20])
def test_codewords_differ_widely(languages):
    codes = language_id.codewords(languages)
    gaps = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(gaps) >= codes.shape[1] / 2


@pytest.mark.parametrize("many", [1, 5])
def test_a_few_labelled_texts_are_enough_to_fit(spark, many):
    docs = spark.createDataFrame([(i, ["en", "de"][i % 2], ["the house", "das Haus"][i % 2]) for i in range(many)], "doc_id long, lang string, text string")
    model = language_id.fit(docs)
    found = docs.select("lang", language_id.language(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang_pred == r.lang for r in found)
