import hashlib
import os
import random

import pytest

from sortline.llm import token_counts

# Made-up texts for the tests: letters of many scripts, marks, blanks and special strings.
POOL = [chr(i) for i in [*range(0x20, 0x3000), *range(0x1F300, 0x1F650)]] + ["<|endoftext|>", "'s", "'LL", " ", "\n", "\x1c", "　", "the", "Σ"] * 900


def odd_text(seed, size=40):
    return "".join(random.Random(seed).choices(POOL, k=size))


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def test_lowest_pair_is_merged_first():
    ranks = {("a", "b"): 1, ("b", "c"): 0, ("a", "bc"): 2}
    assert token_counts.count_after_merges(list("abc"), ranks) == 1
    assert token_counts.count_after_merges(list("abab"), ranks) == 2
    assert token_counts.count_after_merges(list("aaa"), {("a", "a"): 0}) == 2
    assert token_counts.count_after_merges([], ranks) == 0


def test_tokenizers_that_keep_blanks_are_refused(tokenizers_folder):
    with open(os.path.join(tokenizers_folder, "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.TokenCounter(f.read())


def aligned_by_hand(text, a, b):
    """Tokens, groups, links and the groups' digest of one text, comparing every pair of tokens."""
    ids = a.tokenizer.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)
    spans = []
    for side, own in zip((a, b), ids):
        if not text or b"".join(side.bytes[i] for i in own) != f" {text}".encode():
            return 0, 0, 0, [], ""
        ends = [sum(len(side.bytes[i]) for i in own[: k + 1]) for k in range(len(own))]
        spans.append(list(zip(own, [0, *ends], ends)))
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    borders = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    inside = lambda side, low, high: ",".join(str(i) for i, _, e in spans[side] if low < e <= high)
    groups = ";".join(f"{inside(0, s, e)}|{inside(1, s, e)}" for s, e in zip([0, *borders], borders))
    return len(ids[0]), len(ids[1]), len(borders), links, hashlib.sha256(groups.encode()).hexdigest()
