"""Deterministic local stubs for the remote services that some jobs call.

These let the named queries run offline. Production callers pass their own functions to the jobs.
"""

from hashlib import sha256

from tablework.operators.calls import TransientError


def system_test(configuration: str) -> dict[str, bool]:
    """Raise for about 15% of configurations, omit the success flag for 4%, and pass the rest."""
    hash_byte = sha256(configuration.encode()).digest()[0]
    if hash_byte < 38:
        raise RuntimeError("test failed")
    return {} if hash_byte < 48 else {"system_test_successful": True}


def unreliable_call(configuration: str, attempt: int) -> None:
    """Raise a permanent error for about 3% of calls and a transient error for 37%."""
    hash_byte = sha256(f"{configuration}#{attempt}".encode()).digest()[0]
    if hash_byte < 8:
        raise RuntimeError("call failed")
    if hash_byte < 103:
        raise TransientError("not ready yet")


def image_model(context: str, image: bytes) -> str:
    """Return placeholder alt text containing a hash of the context and image bytes."""
    return f"Image {sha256(context.encode() + image).hexdigest()[:12]}"
