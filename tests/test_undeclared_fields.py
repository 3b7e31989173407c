"""Landing files whose fields differ: rows keep their columns and no field is lost."""

from __future__ import annotations

import tempfile

from zonecraft.functions.json_values import top_level_fields
from test_files import write

SENSOR = ["user", "timestamp", "x", "y", "z"]


def test_field_texts_are_those_in_the_line():
    line = ' {"a" : 1.10,"b":1E3 , "c":{"x": [1,  2.50]},"d":"s\\u00e9\\n","e":null, "a\\u0041":-7,"f":true,"g":[ ],"a":"last", "":12345678901234567890} '
    assert top_level_fields(line) == {
        "a": ("string", "last"),
        "b": ("number", "1E3"),
        "c": ("object", '{"x": [1,  2.50]}'),
        "d": ("string", "sé\n"),
        "e": ("null", None),
        "aA": ("integer", "-7"),
        "f": ("boolean", "true"),
        "g": ("array", "[ ]"),
        "": ("integer", "12345678901234567890"),
    }
    assert top_level_fields("{ }") == {}
