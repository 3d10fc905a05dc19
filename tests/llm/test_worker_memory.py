"""What each Python worker needs before it reads a text."""

import tracemalloc

from driftwatch.llm.pieces import LETTER, NUMBER, OTHER, SPACE, char_classes


def test_character_classes_are_found_in_little_memory():
    tracemalloc.start()
    classes = char_classes.__wrapped__()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 60e6
    assert [classes[ord(c)] for c in "aé\U00020000 　7٩.\U0001F600"] == [LETTER] * 3 + [SPACE] * 2 + [NUMBER] * 2 + [OTHER] * 2
    assert not classes[0xD800:0xE000].any()
