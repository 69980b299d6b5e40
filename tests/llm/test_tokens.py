"""Encoding, decoding and packing, against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
import tokenizers

from feedloom.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from feedloom.llm.packing import END_ID, Encoding, pack_texts


def test_encoding_matches_tiktoken_and_decodes_to_the_same_bytes(spark, odd_docs, no_docs, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    texts = ["a  b  c\n\n d", "it's 12,5 <|endoftext|>", "a" * 999 + " " * 500, "abcabc" * 90, "İß \U0001F468‍\U0001F469"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    rows = decode_ids(encode_texts(docs, ranks), ranks).join(docs.distinct(), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["token_ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["data"]) == (r["text"] or "").encode()
    assert decode_ids(encode_texts(no_docs, ranks), ranks).count() == 0


def test_vocabulary_gives_the_ids_of_its_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, own = tokenizers.Tokenizer.from_file(path), Encoding(path)
    library.encode_special_tokens = True  # a document can't insert control tokens
    for text in ("", "a <|endoftext|> b", "tab\téÉ  x\n", " " * 600_000 + "a"):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(spark, odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoding = Encoding(path)
    docs = odd_docs.dropDuplicates(["doc_id"]).coalesce(1)
    rows = pack_texts(docs, path, size=256, open_sequences=4).collect()
    wanted = {r["doc_id"]: [*encoding.encode(r["text"] or ""), END_ID] for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["doc_tokens"] == len(wanted[r["doc_id"]])
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for key, ids in wanted.items():
        joined = []
        for start, piece in sorted(pieces[key]):
            assert start == len(joined)
            joined += piece
        assert joined == ids
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(map(len, wanted.values())) > 0.85 * 256 * len(sequences)
    assert pack_texts(no_docs, path).count() == 0
