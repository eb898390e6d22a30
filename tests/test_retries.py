"""Test that page requests are retried only after transient failures. All service responses are synthetic."""

import pytest

from spinledger.sources import pos_service
from spinledger.sources.pos_service import NO_RESPONSE_STATUS, PosService

FULL = (200, "[{}]")
EMPTY = (200, "[]")
BUSY = (503, "come back later")


@pytest.mark.parametrize(
    ("retries", "answers", "kept", "pauses"),
    [
        (0, [BUSY], [BUSY], []),
        (
            2,
            [BUSY, (NO_RESPONSE_STATUS, None), FULL, (429, "slow down"), EMPTY],
            [FULL, EMPTY],
            [1, 2, 1],
        ),
        (
            2,
            [FULL, BUSY, BUSY, (500, "the last word")],
            [FULL, (500, "the last word")],
            [1, 2],
        ),
        (2, [(401, "wrong key")], [(401, "wrong key")], []),
        (2, [(200, "<html>")], [(200, "<html>")], []),
    ],
)
def test_returns_last_response_for_each_page(
    monkeypatch, retries, answers, kept, pauses
):
    pending_responses, sleep_calls = iter(answers), []
    monkeypatch.setattr(pos_service, "sleep", sleep_calls.append)
    service = PosService(
        "test:",
        api_key_variable=None,
        transport=lambda *_: next(pending_responses),
        retries=retries,
    )
    assert list(service.pages({"entity": "clientes"})) == [
        (page_no, *response) for page_no, response in enumerate(kept)
    ]
    assert sleep_calls == pauses and not list(pending_responses)
