import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from llm.samples import ODD_TEXTS, near_copies, table

from flowlens.llm import byte_bpe
from flowlens.llm.byte_bpe import SPLIT_PATTERN, PrefixTokens, encode_texts, round_trip_digests
from flowlens.llm.queries import vocabulary_50k

PARTS = ["the", " ", "'s", "a", "\n", "é", "ß", "日本", "🎉", "1", "99", "==", "aaaa", "ing", "\t", "<|endoftext|>", "-"]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_50k(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def known(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_texts_encode_as_by_merging(vocabulary, known):
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 15)))
        ids = vocabulary.encode(text)
        assert np.frombuffer(ids, np.uint32).tolist() == known.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_full_memories_start_anew(vocabulary, known, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 7)
    vocabulary.forget()
    for text in near_copies(seed=4, families=4, members=2):
        assert np.frombuffer(vocabulary.encode(text), np.uint32).tolist() == known.encode_ordinary(text)
        assert max(map(len, (vocabulary.pieces, vocabulary.prefixes, vocabulary.neighbours))) <= 7


def test_appending_and_editing_keep_the_encoding_of_the_whole(vocabulary):
    rng = random.Random(3)
    for _ in range(300):
        data, new = ("".join(rng.choices(PARTS, k=rng.randint(0, n))).encode() for n in (60, 5))
        start = rng.randint(0, len(data))
        stop = rng.randint(start, len(data))
        edited = PrefixTokens(vocabulary, data)
        edited.replace(start, stop, new)
        edited.append(b" more")
        whole = PrefixTokens(vocabulary, data[:start] + new + data[stop:] + b" more")
        assert edited.data == whole.data and edited.last == whole.last
        assert vocabulary.decode(np.array(whole.tokens(), np.uint32).tobytes()) == whole.data


def test_documents(spark, vocabulary, known):
    texts = ODD_TEXTS + near_copies(families=3)
    docs = table(spark, texts)
    digests = {r.doc_id: r for r in round_trip_digests(docs, vocabulary).collect()}
    encoded = {r.doc_id: r for r in encode_texts(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = np.array(known.encode_ordinary(text or ""), np.uint32)
        assert bytes(encoded[i].token_ids) == ids.tobytes() and encoded[i].text == text
        assert digests[i].n_tokens == encoded[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
