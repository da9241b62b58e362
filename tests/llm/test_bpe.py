"""Tokens against the tiktoken library, and an exact round trip."""

import os

import tiktoken

from cohortml.llm.bpe import SPLIT_PATTERN, decode, encode, read_ranks


def test_tokens_match_tiktoken(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = read_ranks(path)
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    # Odd texts made up for the test.
    texts += [None, "", " ", "\n\n \t x", "aaaaaaa" * 300, "日本語 ▁▁ <unk> <|endoftext|>", "a\u0000b c", "😀" * 50, "it's  we'll"]
    rows = [(i, t, "t") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = {r.doc_id: r for r in decode(encode(df, tokens), tokens).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].tokens == reference.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(got[i].decoded).decode() == (text or "")


def test_empty_table(spark):
    tokens = [bytes([i]) for i in range(256)]
    assert encode(spark.createDataFrame([], "doc_id long, text string"), tokens).collect() == []
