import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from salestrata.llm.hash_arrays import HashArrays
from salestrata.llm.ngram_model import NgramModel, score_texts, train_ngram_model
from salestrata.llm.support.packed import shard_width
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows

START, END = " start", " end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        ngram_counts = Counter()
        for text in texts:
            tokens = [START, *tokenize(text)]
            for end in range(2, len(tokens) + 1):
                ngram_counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(end - order, 0), end)
                )
        self.plain = {
            ngram[0]: count for ngram, count in ngram_counts.items() if len(ngram) == 1
        }
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(dict)
        self.classes = defaultdict(Counter)
        for ngram, count in ngram_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            self.classes[len(ngram)][count] += 1

    @cache
    def discounts(self, length: int) -> list[float]:
        n = self.classes[length]
        if all(n[count] for count in (1, 2, 3, 4)):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimates = [c - (c + 1) * ratio * n[c + 1] / n[c] for c in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    @cache
    def spared_and_total(self, context: tuple) -> tuple[float, int]:
        discounts = self.discounts(len(context) + 1)
        counts = self.followers[context].values()
        return sum(discounts[min(count, 3)] for count in counts), sum(counts)

    def probability(self, token: str, context: tuple) -> float:
        lower_order_prob = (
            self.probability(token, context[1:])
            if context
            else 1 / (len(self.plain) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts(len(context) + 1)
        count = counts.get(token, 0)
        discount_mass, total = self.spared_and_total(context)
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        tokens = [START, *tokenize(text)]
        contexts = [
            tuple(tokens[max(i - self.order + 1, 0) : i]) for i in range(1, len(tokens))
        ]
        score = sum(map(math.log10, map(self.probability, tokens[1:], contexts)))
        counts = [self.plain.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.plain.values()) + 0.5 * (len(self.plain) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


def chained_text(seed: int) -> str:
    """Generate text from a first-order Markov chain so the model has structure to learn."""
    rng, word_id, tokens = random.Random(seed), 0, []
    for _ in range(rng.randint(0, 60)):
        word_id = (word_id * 7 + int(rng.paretovariate(1))) % 90
        tokens.append(f"{rng.choice('wW')}{word_id}")
    return " ".join(tokens)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    short_edge_case_rows = [
        row for row in make_edge_case_rows() if len(row[1] or "") < 50_000
    ]
    rows = [(seed, chained_text(seed)) for seed in range(150)] + short_edge_case_rows
    train_rows = rows[30:]
    train_ngram_model(make_documents_df(spark, train_rows), str(tmp_path), order)
    actual = score_texts(
        make_documents_df(spark, rows), NgramModel.load(spark, str(tmp_path))
    ).collect()
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    held_out = [row for row in actual if row.doc_id in range(30)]
    assert order == 1 or sum(row.score - row.base_score for row in held_out) > 100


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(map(chained_text, range(100)), 3)
    for context in [(START,), (START, "w1"), ("w1", "w8"), ("unseen", "w1")]:
        total = sum(
            reference.probability(token, context)
            for token in [*reference.plain, "unseen"]
        )
        assert total == pytest.approx(1)


def test_training_counts_all_tokens_in_long_text(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    model = train_ngram_model(docs_df, str(tmp_path), order=2)
    assert model.train_tokens == sum(
        len(tokenize(text)) for _, text in make_edge_case_rows()
    )
    assert all(
        row.n_known == row.n_tokens for row in score_texts(docs_df, model).collect()
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(docs_df, str(tmp_path))


def test_model_trained_on_empty_input_has_perplexity_one(spark, tmp_path):
    model = train_ngram_model(make_documents_df(spark, []), str(tmp_path))
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
    assert tuple(
        score_texts(make_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0, 0, 1)


def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(tmp_path):
    table = HashArrays(tmp_path.as_uri(), shards=3, fields=2)
    random_keys = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    stored_keys = np.unique(
        np.append(random_keys[:10_000], np.array([0, 2**64 - 1], np.uint64))
    )
    values = np.stack(
        [np.arange(len(stored_keys)) % 5 + 1, np.arange(len(stored_keys)) << 30]
    )
    for shard in range(3):
        shard_mask = stored_keys // shard_width(3) == shard
        table.write_shard(shard, stored_keys[shard_mask], values[:, shard_mask])
    assert (table.look_up(stored_keys[::-1]) == values.T[::-1]).all()
    assert not table.look_up(random_keys[10_000:]).any()
