"""Models and digests computed with numpy give what a plain, slow version gives (made-up texts)."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.llm import fingerprints, language, mixing, quality_model, toxicity

TEXTS = [None, "", "a", "one two three", "é ß 漢字\n# * |", "the cat sat on the mat " * 30, "\U0001f642x" * 40]


def plain_fingerprint(text):
    data = (text or "").encode()
    count = [0] * 1024
    for i in range(len(data)):
        at = [data[i + k] if i + k < len(data) else 0 for k in (0, 5, 11)]
        value = (at[0] + (at[1] << 8) + (at[2] << 16)) * 0x9E3779B1 % 2 ** 32
        count[((value ^ value >> 15) * 0x85EBCA77 % 2 ** 32) >> 22] += 1
    bounds = np.quantile(count, [0.25, 0.5, 0.75])
    quarter = [sum(bound < c for bound in bounds) for c in count]
    digest = [min(255, round(8 * math.log2(len(data) + 1)))]
    digest += [sum(quarter[i + k] * 4 ** k for k in range(4)) for i in range(0, 1024, 4)]
    return bytes(digest).hex()


def test_fingerprint_counts_byte_triplets():
    draw = random.Random(1)
    long = "".join(draw.choices("abcdefgh \n", k=5000))
    for text in [*TEXTS, long]:
        assert fingerprints.fingerprint(text) == plain_fingerprint(text)


class PlainKneserNey:
    """Interpolated Kneser-Ney over tuples of characters, from its definition."""

    def __init__(self, texts):
        self.counts = {language.ORDER: Counter(g for t in texts for g in self.grams(t))}
        for order in range(language.ORDER - 1, 0, -1):
            self.counts[order] = Counter(g[1:] for g in self.counts[order + 1])
        self.totals, self.kinds, self.discount = {}, {}, {}
        for order, counts in self.counts.items():
            totals, kinds = defaultdict(int), defaultdict(int)
            for gram, n in counts.items():
                totals[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
            self.discount[order] = once / (once + 2 * twice) if once and twice else 0.5
            self.totals[order], self.kinds[order] = totals, kinds

    @staticmethod
    def grams(text):
        chars = [0] * (language.ORDER - 1) + text.tolist()
        return [tuple(chars[i - language.ORDER + 1:i + 1]) for i in range(language.ORDER, len(chars))]

    def chance(self, gram):
        order = len(gram)
        if not order:
            return 1 / language.ALPHABET
        context = gram[:-1]
        if context not in self.totals[order]:
            return self.chance(gram[1:])
        discount, total = self.discount[order], self.totals[order][context]
        return (max(self.counts[order][gram] - discount, 0) / total
                + discount * self.kinds[order][context] / total * self.chance(gram[1:]))


def test_language_model_is_interpolated_kneser_ney():
    draw = random.Random(2)
    invented = lambda letters: language.characters("".join(draw.choices(letters, k=300)))
    texts = {lang: [invented(letters) for _ in range(5)] for lang, letters in (("a", "aabcde  "), ("b", "aaxyzé '"))}
    models = [language._levels(np.concatenate([language.ngrams(t) for t in own])) for own in texts.values()]
    table = language._joined(models)
    tested = [invented("aabcdexyzéq  "), language.characters("漢 a"), texts["a"][0]]
    for i, own in enumerate(texts.values()):
        plain = PlainKneserNey(own)
        for text in tested:
            want = [math.log(plain.chance(g)) for g in plain.grams(text)]
            assert language._score(table, language.ngrams(text))[:, i] == pytest.approx(want, abs=1e-4)


def test_severity_is_the_sum_of_the_chances_to_pass_each_threshold():
    model = toxicity.ToxicityModel({"vile": 2.0, "vile*": 1.0, "bad": 0.5}, np.array([1.0, 2.0, 4.0]))
    # "vileness" only has the beginning; a repeated word counts once.
    values = {"vile": 2.0, "Vileness bad BAD": 1.5, "vile, vilest": 3.0, "": 0.0, None: 0.0}
    got = toxicity.predict(model, list(values))
    want = [sum(1 / (1 + math.exp(t - v)) for t in model.thresholds) for v in values.values()]
    assert got["severity"].tolist() == pytest.approx(want)
    assert got["toxic"].tolist() == [v >= 1.0 for v in values.values()]


def test_network_rates_overlapping_chunks(monkeypatch):
    monkeypatch.setattr(quality_model, "BLOCK", 4 * quality_model.STEP)
    model = quality_model.fit([], np.array([]))
    step, width = quality_model.STEP, quality_model.WIDTH
    draw = random.Random(3)
    for n in (0, 1, step - 1, step, step + 1, 2 * step, 9 * step + 5):
        text = "".join(draw.choices("abc #é", k=n))
        data = text.encode() or b"\0"
        padded = data + bytes(width)
        response = np.array([np.maximum(model.filter_bias + sum(
            model.filters[k][padded[i + k]] for k in range(width)), 0) for i in range(len(data))])
        starts = range(0, max(1, len(data) - step), step)
        rated = [response[s:s + 2 * step].mean(axis=0) @ model.raters + model.rater_bias for s in starts]
        value = np.maximum(rated, 0).max(axis=0) @ model.final[:-1] + model.final[-1]
        assert quality_model.predict(model, text) == pytest.approx(1 / (1 + math.exp(-value)), abs=1e-4)


def test_copies_follow_the_poisson_distribution(spark):
    rates = [0.01, 0.7, 3.0, 80.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double")
    for rate, sums in rows.select("rate", mixing.cumulative(F.col("rate"))).collect():
        want = np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(sums))])
        assert sums == pytest.approx(want.tolist())
        assert sums[-1] == pytest.approx(1)
