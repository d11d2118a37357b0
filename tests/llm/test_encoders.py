"""What a worker's memo of words takes."""

from sys import getsizeof

from tertulia.llm.encoders import Memo


def test_full_memo_stays_small():
    memo, most = Memo(lambda word: word + b"\x01\x00\x00\x00"), 0
    for number in range(600_000):
        word = b"word%08d" % number
        assert memo[word].startswith(word)
        if number % 50_000 == 49_999:
            most = max(most, getsizeof(memo) + sum(getsizeof(k) + getsizeof(v) for k, v in memo.items()))
    assert most < 60e6
