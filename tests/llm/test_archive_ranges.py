"""Archives named .gz, read by byte range; all payloads are made up for the tests."""

from __future__ import annotations

import io
import random
import tempfile

import pytest

from marketsignals.llm import warc, warc_ranges


def archive(payloads: dict[str, bytes]) -> bytes:
    return b"".join(warc.record(name, "u", data, None, "d") for name, data in payloads.items())


def nested() -> dict[str, bytes]:
    """Records of random bytes, of none, and of whole archives that were stored as they are."""
    chance = random.Random(1)
    inner = archive({f"urn:inner:{i}": chance.randbytes(chance.choice([0, 300, 9000])) for i in range(150)})
    payloads = {f"urn:page:{i}": chance.randbytes(chance.choice([0, 40, 6000])) + warc.MAGIC for i in range(60)}
    return payloads | {"urn:page:60": inner, "urn:page:61": b"", "urn:page:62": inner[:50_000], "urn:page:63": b"end"}


def test_every_range_owns_the_records_that_start_in_it():
    payloads = nested()
    data = b"\0\0".join([archive(payloads), archive({"urn:page:64": b"after a gap"}), b""])
    whole = [at for at, found in warc_ranges.members(io.BytesIO(data), 0, len(data)) if found is not None]
    assert len(whole) == len(payloads) + 1
    for size in (700, 40_000, 250_000):
        file, starts = io.BytesIO(data), []
        for start in range(0, len(data), size):
            first = warc_ranges.first_start(file, start, start + size)
            if first is not None:
                starts += [at for at, found in warc_ranges.members(file, first, start + size) if found is not None]
        assert starts == whole


@pytest.mark.parametrize("size", [5000, 1 << 27])
def test_archives_named_gz_give_the_same_records_from_any_split(spark, size):
    payloads = nested()
    names = list(payloads)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for file, part in (("a b%20c.warc.gz", names[:20]), ("d.warc.gz", names[20:]), ("none.warc.gz", [])):
        with open(f"{folder}/{file}", "wb") as out:
            out.write(archive({name: payloads[name] for name in part}))
    if size == 5000:
        found = warc_ranges.read_ranges(spark, folder, warc.parse_record, warc._RECORD, range_bytes=size)
    else:
        found = warc.read_archive(spark, folder)
    assert sorted((r["record_id"], bytes(r["payload"])) for r in found.collect()) == sorted(payloads.items())


@pytest.mark.parametrize("harm", ["cut", "changed", "start"])
def test_damaged_archives_end_with_an_error(spark, harm):
    data = bytearray(archive({f"urn:page:{i}": random.Random(i).randbytes(3000) for i in range(40)}))
    starts = [at for at, found in warc_ranges.members(io.BytesIO(data), 0, len(data)) if found]
    if harm == "cut":
        del data[-100:]
    else:
        # The first record that starts in the second range, within its data or its header.
        at = next(at for at in starts if at >= 20_000) + (1000 if harm == "changed" else 0)
        data[at : at + 3] = b"???"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/pages.warc.gz", "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="is damaged"):
        warc_ranges.read_ranges(spark, folder, warc.parse_record, warc._RECORD, range_bytes=20_000)


def test_header_lines_may_be_odd():
    head = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nno colon here\r\nX-Name: caf\xe9\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert warc.parse_record(head) == ("", "warcinfo", None, None, None, b"", b"abc")
