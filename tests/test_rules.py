"""Rules on small made-up rows: typing, feature names and the change log."""

from __future__ import annotations

from datetime import datetime

from pointmap.operators.prepare import parse_feature_list


def test_listed_names_keep_their_white_space():
    assert parse_feature_list([" b", "a", "a", None, ""]) == [" b", "a"]
    assert parse_feature_list(" b, a,,a") == ["b", "a"]
