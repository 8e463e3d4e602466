"""Test secret scanning. All credentials here are randomly generated fakes."""

import hashlib
import math
import random
import re
import string

import pytest

from tabwright.llm import queries
from tabwright.llm.automata import infer_automaton, log_likelihood
from tabwright.llm.secret_formats import learn_formats
from tests.llm.support import stored

BASE62 = string.ascii_letters + string.digits


def make_fake_secret(prefix, length, seed, alphabet=BASE62):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def test_state_merging_preserves_prefix_and_collapses_random_suffix_to_loop():
    automaton = infer_automaton(
        make_fake_secret("key_", 30, seed) for seed in range(300)
    )
    assert len(automaton) == len("key_") + 1
    for state in automaton:
        assert sum(2**log_prob for _, log_prob in state.values()) == pytest.approx(1)
    unseen_secret = make_fake_secret("key_", 30, seed=-999)
    assert log_likelihood(automaton, unseen_secret) == pytest.approx(
        -30 * math.log2(62), rel=0.05
    )
    assert log_likelihood(automaton, unseen_secret.replace("key_", "kez_")) == -math.inf


def test_states_with_different_distributions_are_not_merged():
    examples = [
        make_fake_secret(make_fake_secret("", 9, seed, "abc") + "-", 9, seed, "012")
        for seed in range(2000)
    ]
    automaton = infer_automaton(examples)
    assert log_likelihood(automaton, "abcabcabc-012012012") > -40
    assert log_likelihood(automaton, "012012012-abcabcabc") < -50


def test_learn_formats_requires_minimum_distinct_examples(spark):
    rows = [("many", make_fake_secret("x_", 20, seed)) for seed in range(60)] + [
        ("same", "abc")
    ] * 60
    rows += [(None, "abc"), ("many", None), ("many", "x" * 9999)]
    (learned,) = learn_formats(
        spark.createDataFrame(rows, "kind string, value string"), 50
    )
    assert (learned.kind, learned.shortest, learned.longest) == ("many", 22, 22)
