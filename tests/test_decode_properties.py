"""Random message bodies (made up by hypothesis) decode exactly as the
plain-Python decoder says: same valid rows, same rejection reasons."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from plain_decoder import COLS, WIRE, decode_body

from tillflow.operators import decode as dec
from tillflow.schema import MESSAGE_SCHEMA

numbers = st.one_of(
    st.none(),
    st.integers(-10**6, 10**6),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["12.50", "3", "2.7", "-1", "n/a", "", " 4 ", "1e3", "abc", True]),
)
times = st.one_of(
    st.none(),
    st.integers(0, 2_000_000_000_000),
    st.sampled_from(
        [
            "2024-01-31T10:00:00.123456+0000",
            "2024-01-31T23:30:00.000000-0500",
            "2024-01-25T22:25:58.181Z",
            "2024-01-31T10:00:00+05:30",
            "2024-02-30T10:00:00Z",
            "2024-01-31T10:00:00",
            "1706695200123",
            "not-a-date",
            "",
        ]
    ),
)
texts = st.one_of(st.none(), st.text(max_size=8), st.sampled_from(["home", " Home ", "Zoë", "x" * 300]))


@st.composite
def bodies(draw):
    body = {}
    for name in WIRE:
        if draw(st.integers(0, 9)) == 0:
            continue  # the field is left out
        if name in ("productPrice", "productQuantity", "totalAmount"):
            body[name] = draw(numbers)
        elif name == "transactionDate":
            body[name] = draw(times)
        else:
            body[name] = draw(texts)
    if draw(st.integers(0, 14)) == 0:
        body["salesChannel"] = "app"
    raw = json.dumps(body).encode()
    cut = draw(st.integers(0, 20))
    return raw[: len(raw) // 2] if cut == 0 else raw


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=1, max_size=40))
def test_random_bodies(spark, batch):
    rows = [(None, b, "shop.transactions", 0, i, dt.datetime(2024, 1, 1), 0) for i, b in enumerate(batch)]
    decoded = dec.decode(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    for r in decoded:
        status, out = decode_body(batch[r["offset"]])
        if status == "valid":
            assert r["reason"] is None and not r["skipped"]
            assert {c: r[c] for c in COLS} == out, batch[r["offset"]]
        elif status == "bad":
            assert r["reason"] == out, batch[r["offset"]]
        else:
            assert r["skipped"]
