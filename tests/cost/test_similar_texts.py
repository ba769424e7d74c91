"""Similarity search restricted to a subset of query texts. All texts are synthetic."""

import random
from itertools import combinations

import pytest

from assaymart.operators.similarity import find_similar_pairs
from tests.support.brute_force import edit_distance
from tests.support.tables import measured, rows_of, table

TEXT_SCHEMA = "id int, block int, text string"


def test_non_query_texts_shuffle_few_signatures(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("абвгдеклмнопрсту", k=24)) for _ in range(2_000)]
    names += [names[0][1:-1], f"ъ{names[0]}ъ", names[1][1:]]
    texts = table(spark, TEXT_SCHEMA, [(i, 0, name) for i, name in enumerate(names)])
    with measured(spark) as cost:
        assert rows_of(
            find_similar_pairs(texts, "id", "block", "text", wanted="id = 0")
        ) == [(0, 2_000, 2), (0, 2_001, 2)]
    assert cost.shuffled < 10 * len(names)


@pytest.mark.parametrize("crowd", [1000, 1])
def test_finds_all_longer_and_shorter_matches_for_query_texts(spark, crowd):
    rng, alphabet = random.Random(2), "abcdefgё𝒳|"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 2, 4, 5, 7, 11, 16)
    ]
    names = list(
        enumerate(sorted({add_typos(text) for text in originals for _ in range(60)}))
    )
    texts = table(spark, TEXT_SCHEMA, [(i, 0, name) for i, name in names])
    assert rows_of(
        find_similar_pairs(texts, "id", "block", "text", crowd, wanted="id % 3 = 0")
    ) == [
        (i, j, distance)
        for (i, a), (j, b) in combinations(names, 2)
        if i * j % 3 == 0
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
