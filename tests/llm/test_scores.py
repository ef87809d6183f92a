import random
import tracemalloc

import numpy as np

from sortline.llm import language, quality

ENGLISH = "the cat and the dog went to the house with their friends and then they were happy there"
GERMAN = "der hund und die katze gingen mit ihren freunden nach hause und dann waren sie dort sehr froh"


def shuffled(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_ngram_places_by_hand():
    found, counts = language.ngram_counts("Aa, b")
    texts = {"".join(chr(int(c) >> s & 0x1FFFFF) for s in (42, 21, 0) if int(c) >> s): int(n) for c, n in zip(found, counts)}
    assert texts == {"a": 2, "b": 1, " a": 1, "aa": 1, "a ": 1, " b": 1, "b ": 1, " aa": 1, "aa ": 1, "a b": 1, " b ": 1}


def test_chain_marginals_by_enumeration():
    draw = np.random.default_rng(0)
    lengths, links = np.array([2, 5, 1, 5]), draw.normal(size=4)
    own = [draw.normal(size=n) for n in lengths]
    expected = []
    for scores in own:
        n, total, good = len(scores), 0.0, 0.0
        for state in range(1 << n):
            labels = np.array([state >> t & 1 for t in range(n)])
            weight = np.exp(scores @ labels + sum(links[2 * a + b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * labels
        expected.append(good / total)
    order, live = quality.side_by_side(lengths)
    forward, backward = quality.chain_odds(np.concatenate(own)[order], live, links)
    assert np.allclose(quality.sigmoid(forward + backward), np.concatenate(expected)[order])


def test_one_very_long_text_among_short_ones_takes_little_memory():
    field = quality.LineField(np.zeros((12, 7)), np.ones(3 * 12 * 9), np.ones(4), np.array([0.0, 1.0]))
    texts = ["a b\n" * 60_000] + ["short"] * 10_000
    tracemalloc.start()
    scores = field.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 10_001 and peak < 500e6
