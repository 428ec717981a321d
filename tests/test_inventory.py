import base64
import json

import pytest

from tablework.jobs import inventory
from tests.helpers import rows

SIZE_LIMIT_BYTES = 2 * 1024 * 1024


@pytest.fixture
def objects(frame):
    def make_objects_df(sizes: dict[str, int]):
        return frame(
            "stored_objects",
            [("b", key, size, "t", None) for key, size in sizes.items()],
        )

    return make_objects_df


TREE = dict.fromkeys(
    ["z", "/lead", "a/", "a//x", "a/b/c/d", "a/é", "a/Z", "a/\n", "a/y"], 10
)


def test_listings_sort_folders_first_and_preserve_edge_case_keys(objects, either_path):
    listings_df = inventory.directory_listings(objects(TREE))
    assert rows(
        listings_df.filter("folder IN ('', 'a/')"),
        "folder",
        "position",
        "label",
        "kind",
    ) == [
        ("", 1, "/", "folder"),
        ("", 2, "a/", "folder"),
        ("", 3, "z", "file"),
        ("a/", 1, "/", "folder"),
        ("a/", 2, "b/", "folder"),
        *(
            ("a/", position, name, "file")
            for position, name in enumerate(["a/", *"\nZyé"], start=3)
        ),
    ]
    for folder in ("", "a/", "a//", "nowhere/"):
        folder_df = inventory.list_folder(objects(TREE), "b", folder)
        assert rows(folder_df) == [row for row in rows(listings_df) if row[1] == folder]


def test_aggregates_folder_sizes_recursively(objects):
    assert rows(inventory.folder_sizes(objects(TREE)).drop("bucket_name")) == [
        ("", 0, 9, 1, 90),
        ("/", 1, 1, 1, 10),
        ("a/", 1, 7, 5, 70),
        ("a//", 2, 1, 1, 10),
        ("a/b/", 2, 1, 0, 10),
        ("a/b/c/", 3, 1, 1, 10),
    ]


def test_classifies_objects_by_exact_suffix(objects):
    sizes = {
        "a.JSON": 0,
        "a.csv.gz": 0,
        "a.js": SIZE_LIMIT_BYTES - 1,
        "a.py": SIZE_LIMIT_BYTES,
        "a.py/": 0,
        "a.txt\n": 0,
    }
    assert [row[2:] for row in rows(inventory.classify(objects(sizes)))] == [
        ("other", False),
        ("archive", False),
        ("other", True),
        ("code", False),
        ("folder", False),
        ("other", False),
    ]


def test_uris_are_split_without_decoding(frame, objects):
    # Synthetic URIs; the bucket does not exist.
    uris = ["S3://b/x", "b/a b.txt", "s3://b", "s3://b/", "s3://b/a b.txt"]
    uris_df = frame("uri string", zip(uris))
    assert [
        row[1:]
        for row in rows(inventory.object_details(uris_df, objects({"a b.txt": 1})))
    ] == [
        ("S3:", "S3://b/x", "x", False, None, None, False),
        ("b", "b/a b.txt", "a b.txt", False, None, None, False),
        ("b", "s3://b", "b", False, None, None, False),
        ("b", "", "", False, None, None, False),
        ("b", "a b.txt", "a b.txt", True, 1, "t", True),
    ]


def test_image_payloads_decode_to_original_bytes(frame):
    bodies = {"a.png": bytes(range(256)), "b.gif": b"", "c.PNG": b"x", "d.png": None}
    objects_df = frame(
        "stored_objects", [("b", key, 0, None, body) for key, body in bodies.items()]
    )
    payloads = rows(inventory.image_payloads(objects_df))
    assert [key for _, key, _, _ in payloads] == ["a.png", "b.gif"]
    for _, key, data, payload in payloads:
        assert base64.b64decode(data, validate=True) == bodies[key]
        expected_payload = {"type": "base64", "media_type": "image/jpeg", "data": data}
        assert base64.b64decode(payload, validate=True).decode() == json.dumps(
            expected_payload
        )
