"""Declared schemas written as text."""

import pytest

from tableflow.schemas import struct_from_text, structs_from_json


def test_compact_form():
    schema = struct_from_text("state:STRING, number:integer")
    assert schema.simpleString() == "struct<state:string,number:bigint>"
    for bad in ("state", "", "a:STRING,", "a:NO_TYPE"):
        with pytest.raises(ValueError):
            struct_from_text(bad)


def test_json_form():
    text = '{"Tags": [{"name": "Id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "Tag", "type": "STRING"}]}'
    schema = structs_from_json(text)["Tags"]
    assert schema.simpleString() == "struct<Id:bigint,Tag:string>"
    assert [f.nullable for f in schema] == [False, True]
