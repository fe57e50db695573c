"""Features of candidates for the secret scan."""

from lendwatch.llm.secret_scan import features


def test_features_cover_the_whole_run():
    run = "a" * 300 + "1" * 200 + "B" * 100 + "word" * 100  # made up for this test
    length, turns, digits, upper, _, covered = features(run, 0, len(run), None, frozenset({"word"}))[:6]
    assert (length, turns, digits, upper, covered) == (1000, 3 / 1000, 0.2, 0.1, 0.4)
