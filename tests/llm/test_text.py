import re

import numpy as np
import pyarrow as pa
from llm.samples import ODD_TEXTS, near_copies

from flowlens.llm.text import ALPHANUMERIC, SPACED, distinct_per_text, shingles_of, text_chunks, words_of

TEXTS = ODD_TEXTS + near_copies(families=4)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_are_those_of_the_pattern_and_hashes_tell_them_apart():
    for letters, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        by_word, at = {}, 0
        for chunk in text_chunks(pa.array(TEXTS, pa.string()), limit=500):
            found = words_of(chunk, letters)
            for first, last in zip(found.first, found.first[1:]):
                expected = re.findall(pattern, _lower(TEXTS[at]))
                assert last - first == len(expected)
                for word, value in zip(expected, found.hash[first:last].tolist()):
                    assert by_word.setdefault(word, value) == value
                at += 1
        assert at == len(TEXTS) and len(set(by_word.values())) == len(by_word)


def test_distinct_shingles_of_a_text():
    for chunk in text_chunks(pa.array(TEXTS, pa.string())):
        sets = distinct_per_text(shingles_of(words_of(chunk, SPACED), 5))
        for i, n in enumerate(sets.per_text):
            own = _lower(TEXTS[chunk.start + i]).encode().split()
            assert n == len({tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else ())
            assert np.all(np.diff(sets.hash[sets.first[i]:sets.first[i + 1]].astype(object)) > 0)


def test_sliced_arrays_and_empty_tables():
    sliced = pa.array(["ab cd", None, "ef"]).slice(1)
    assert [words_of(c, SPACED).per_text.tolist() for c in text_chunks(sliced)] == [[0, 1]]
    assert list(text_chunks(pa.array([], pa.string()))) == []


def test_very_long_texts_give_the_same_words_and_ngrams_in_parts(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from flowlens.llm import language_id, text

    rng = np.random.default_rng(1)
    long = "".join(rng.choice(list("ab é日🎉 \n"), 5000)) + "x" * 3000 + " end é"
    whole = next(text.text_chunks(pa.array([long])))
    words, (grams, letters) = text.words_of(whole, text.SPACED), language_id.ngram_buckets(whole)
    monkeypatch.setattr(text, "CHUNK_BYTES", 700)
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 700)
    again, parts = text.words_of(whole, text.SPACED), list(language_id.ngram_parts(whole))
    assert (again.hash == words.hash).all() and (again.size == words.size).all() and len(parts) > 5
    assert sum(n for _, n in parts) == letters
    for length, all_of_it in enumerate(grams):
        assert (np.concatenate([part[length].hash for part, _ in parts if len(part) > length]) == all_of_it.hash).all()
