"""Long texts full of the same thing take time in proportion to their length. A search that
compared everything found with everything else would take hours here. All values are made up."""

import os
import random
import string

import pytest

from modelyard.llm import page_text, pseudonyms, secret_scan, spans, token_counts

MANY = 40_000


def test_many_secrets_in_one_text():
    found = secret_scan.find_secrets("token=abcdefgh1 " * MANY)
    assert len(found) == MANY and found[-1] == ("assign", 16 * (MANY - 1), 16 * MANY - 1)


def test_a_long_secret_is_found_whole():
    value = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=3000))
    assert secret_scan.find_secrets(f"private key {value} end") == [("novel", 12, 12 + len(value))]


@pytest.mark.parametrize("part", ["-----BEGIN PRIVATE KEY-----", "-----BEGIN PRIVATE KEY----- a: ", "eyJ", "eyJa.", "-----BEGIN PRIVATE KEY-----\n\\ "])
def test_marks_of_keys_without_keys(part):
    secret_scan.find_secrets("key " + part * MANY)


def test_many_personal_values_in_one_text():
    assert pseudonyms.pseudonymise("8.8.8.8 a " * MANY, b"made up for the test")[1] == MANY


@pytest.mark.parametrize("part", ["<a x ", "<a x=\"", "<!", "<script ", "<div></b>", "<aside><article>x</article></aside>", "<p class=ad>x<p>"])
def test_broken_markup(part):
    page_text.lines_of("<p>Text</p>" + part * MANY)


def test_tags_end_where_they_should():
    html = """<p title="a > b">One</p><p class=ad>Buy<p>Two<ul><li>Three<li><b>Four</b></ul><p>it's<a href='x>y'>Five</a><p>Six <a href="cut"""
    assert [x.text for x in page_text.lines_of(html)] == ["One", "Two", "Three", "Four", "it'sFive", "Six"]


def test_many_equal_lines():
    own, other = [1, 2] * 5000, [2, 1, 3] * 3000
    assert len(page_text.shared_lines(own, other)) == len(page_text.shared_lines(own, other, 1 << 20)) == 6000


def test_long_white_space_is_counted():
    counter = token_counts.Counter(token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    one, two = counter.count("a" + " " * 600_000), counter.count("a" + " " * 600_001 + "b")
    assert two == one + counter.count(" b")


def test_spans():
    free = spans.apart_from([(5, 8), (1, 3), (2, 4), (8, 9)])
    assert [free(a, a + 1) for a in range(10)] == [True, False, False, False, True, False, False, False, False, True]
    assert free(4, 5) and not free(0, 10) and spans.apart_from([])(0, 1)
    assert spans.replace_spans("abcdef", [(1, 3, "-"), (2, 4, "no"), (5, 6, "")]) == "a-e"
