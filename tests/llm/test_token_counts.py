import os

import pytest

from claimscope.llm.token_counts import CountingTransducer, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: odd spacing, special strings, combining marks, long words, emoji, other scripts.
TEXTS = [
    "", " ", "Hello world", "don't  stop'll\n\nnow\t1234 a1b2", "<|endoftext|> in a text<|startoftext|>x", "É é ́x ΣΑΣ İstanbul",
    "a b c\x1cd\x85e\x0bf", "x" * 5000, "word " * 3000, "日本語のテキスト 😀😀👩‍👩‍👧 مرحبا", "ends with space ", "\r\n\r\n", "!!!???...;;; ((a))", "it's. IT'S, x'. e\u0301. a<|endoftext|>. Ab|> <|endoftext |>", "ª². ½! x\u200b. K.",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_chunks_compose_to_the_library_count(library, chunk):
    with open(PATH, encoding="utf-8") as f:
        machine = CountingTransducer(f.read())
    short = [t for t in TEXTS if len(t) < 1000 or chunk == 1000]
    assert [machine.count(t, chunk) for t in short] == [library(t) for t in short]


def test_documents(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(99, None, None), (2, TEXTS[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(tuple(r) for r in token_counts(docs, PATH, limit=1000).collect())
    want = sorted((i, len((t or "").encode()), library(t or ""), library(t or "") > 1000) for i, t, _ in rows)
    assert got == want


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
