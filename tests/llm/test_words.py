"""Word hashes depend on the word alone, wherever it stands."""

from __future__ import annotations

from screenlab.llm.words import word_runs


def test_equal_words_have_equal_hashes_in_long_texts():
    words = [f"w{i % 1009}" for i in range(100_000)]
    long, none, short = word_runs([" ".join(words), None, " ".join(words[:1009])], size=1000)
    assert long.counts.tolist() == [100_000] and none.counts.tolist() == [0] and short.counts.tolist() == [1009]
    assert len(set(short.hashes.tolist())) == 1009
    assert all(long.hashes[i] == short.hashes[i % 1009] for i in range(100_000))
