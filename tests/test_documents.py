"""Which annotation texts count as one JSON object, and exact box scaling."""

import json

import pytest

from colonyframe.functions import documents

WHOLE = '{"sample_id": 7, "labels": []}'


@pytest.mark.parametrize(("text", "good"), [
    (WHOLE, True), (f"\n {WHOLE} \n", True), ('{"a": 1, "a": 2}', True),
    (f"{WHOLE} trailing", False), (WHOLE + WHOLE, False), (f"{WHOLE},{WHOLE}", False),
    (f'{WHOLE},"end-of-document"', False), (f"{WHOLE}]", False), ("﻿" + WHOLE, False),
    ("[1]", False), ("", False), (WHOLE[:-4], False)])
def test_exactly_one_object_is_accepted(spark, text, good):
    documents.accept_repeated_keys(spark)
    frame = spark.createDataFrame([(bytearray(text.encode()),)], "content binary")
    written = frame.select(documents.document_text(documents.parse_document("content"))).first()[0]
    assert (written is not None) == good
    if good:
        assert json.loads(written) == json.loads(text)
