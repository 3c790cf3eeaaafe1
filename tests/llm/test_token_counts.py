"""Token counts against the tokenizer itself."""

import os

import pytest
from texts import invented_texts, rows_of, table
from tokenizers import AddedToken, Tokenizer

from warmspell.llm.queries import token_counts
from warmspell.llm.token_counts import count_tokens

# Made-up texts that put white space and control strings where cuts between words could go wrong.
SPACED = ["<|endoftext|>", " <|endoftext|> ", "a  <|endoftext|>  b", "it's  we'll\n\n  x", "tab\t tab \t", "  ", " \n ", "\n", "a   b", "a   b",
          "x 　 y", "a   b", "1 234  5", "don 't", "\x1c \x1d a", " \u0085 b", "é  É ß", "😀  😀", "word " * 3000, "x" * 5000, " <|endof", "a \x00 b"]


def counts(tokenizer: Tokenizer, rows):
    return {(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = rows_of(invented_texts() + SPACED)
    found = count_tokens(table(spark, rows), path)
    assert {tuple(r) for r in found.collect()} == counts(Tokenizer.from_file(path), rows)


def test_added_tokens_that_take_space_with_them(spark, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_special_tokens([AddedToken("<cut>", lstrip=True, rstrip=True)])
    tokenizer.enable_truncation(3)
    path = os.path.join(scratch, "made.json")
    tokenizer.save(path)
    tokenizer.no_truncation()
    rows = rows_of(["a  <cut>  b", "<cut> <cut>", "one two three four five", *SPACED])
    assert {tuple(r) for r in count_tokens(table(spark, rows), path).collect()} == counts(tokenizer, rows)


def test_no_texts_and_repeated_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(None, "a b", *[None] * 9), (None, None, *[None] * 9), (1, "a", *[None] * 9), (1, "a", *[None] * 9)]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(table(spark, rows), path).collect()) == [(0, 0), (0, 2), (1, 1), (1, 1)]
    assert count_tokens(table(spark, []), path).count() == 0


def test_count_query(spark, data_root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in token_counts(spark, f"{data_root}/sf0.001").collect()} == {(*r, r[2] > 1024) for r in counts(tokenizer, rows)}
