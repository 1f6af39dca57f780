"""Compare malformed response detection with Python's JSON parser, using synthetic corrupted bodies."""

import json

from chordloom.sources.responses import decode_pages, decode_searches
from tests.compare import index_by_key
from tests.tables import hit, page, release, search, track


def expected_fault(body: str | None, array_field: str) -> str | None:
    if not body:
        return "no_body"
    try:
        document = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    return None if isinstance(document.get(array_field), list) else "no_array"


def generate_corrupt_bodies(body: str) -> set[str | None]:
    truncated = {body[:length] for length in range(len(body) + 1)}
    missing_char = {body[:pos] + body[pos + 1 :] for pos in range(len(body))}
    variants = {
        f"{body} x",
        body * 2,
        f"{body}}}",
        f"[{body}]",
        f" \n{body}\t\n",
        body.replace('"', "'"),
    }
    invalid_payloads = {
        None,
        " ",
        "null",
        "7",
        "{}",
        "<p>{}</p>",
        '{"error": "busy"}',
        '{"artists": {}, "releases": "none"}',
    }
    suffixes = [
        ',"x":1',
        ',"is_whole":true} <html>',
        ",{}",
        '],"x":[1',
        f'],"parts":[{{}},{body}',
        ",{}]} <html>",
    ]
    variants |= {body + suffix for suffix in suffixes}
    return truncated | missing_char | variants | invalid_payloads


def test_decode_searches_flags_malformed_bodies(spark):
    bodies = generate_corrupt_bodies(
        search(1, 1, 0, "x", hit("a", 'The "}]" Band', country="Perú"), None)["body"]
    )
    decoded_df = decode_searches(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    assert index_by_key(decoded_df, "body", "fault") == {
        body: expected_fault(body, "artists") for body in bodies
    }


def test_decode_pages_flags_malformed_bodies_with_and_without_media(spark):
    mixed_type_track = track("b") | {
        "recording": {"length": 5, "video": False, "tags": [{"name": None}]}
    }
    bodies = generate_corrupt_bodies(
        page(1, "a", release("a", 0, "1999", mixed_type_track), size=12)["body"]
    )
    for with_media in (True, False):
        decoded_df = decode_pages(
            spark.createDataFrame([(body,) for body in bodies], "body string"),
            with_media,
        )
        assert index_by_key(decoded_df, "body", "fault") == {
            body: expected_fault(body, "releases") for body in bodies
        }
